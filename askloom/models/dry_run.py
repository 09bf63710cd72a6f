"""Stub clients for hosted models, used to dry-run a job without network access or API costs.

They receive the same inputs as a real endpoint and go through the same batching, rate limiting and
parsing, but only count and copy words.
"""

import re
import zlib

from askloom.functions.text import SENTENCE_PATTERN

EMBEDDING_SLOTS = 64

Prompt = list[dict[str, str]]


def _words(text: str) -> set[str]:
    return set(re.findall(r"[^\W_]+", text.lower()))


def embed(texts: list[str]) -> list[list[float]]:
    """Hash each text's words into a short vector."""
    vectors = [[0.0] * EMBEDDING_SLOTS for _ in texts]
    for vector, text in zip(vectors, texts, strict=True):
        for word in _words(text):
            sign, slot = divmod(zlib.crc32(word.encode()), EMBEDDING_SLOTS)
            vector[slot] += 1 - 2 * (sign % 2)
    return vectors


def _generate_answer(prompt: Prompt) -> str:
    context, _, question = prompt[-1]["content"].rpartition("\n")
    prefix = (
        prompt[-2]["content"].partition(" ")[0]
        if prompt[-2]["role"] == "assistant"
        else "Response:"
    )
    query_words = _words(f"{question} {prompt[0]['content']}")
    sentences = re.findall(SENTENCE_PATTERN, context.partition(" ")[2])
    return f"{prefix} {max(sentences, key=lambda sentence: len(_words(sentence) & query_words), default='')}"


def answer(prompts: list[Prompt]) -> list[str]:
    """Answer with the context sentence that shares the most words with the question and instructions."""
    return [_generate_answer(prompt) for prompt in prompts]


def _judge_response(prompt: Prompt) -> str:
    expected, _, response = (
        prompt[-1]["content"].partition("Expected:")[2].partition("\nResponse:")
    )
    ref_words = _words(expected)
    response_words = _words(response)
    return (
        "YES"
        if ref_words
        and 4 * len(ref_words & response_words) >= len(ref_words) + len(response_words)
        else "NO"
    )


def judge(prompts: list[Prompt]) -> list[str]:
    """Accept a response whose word-level F1 against the expected response is at least 0.5."""
    return [_judge_response(prompt) for prompt in prompts]


def write_question(prompts: list[Prompt]) -> list[str]:
    """Build a question from every second word of the passage, with the passage as the answer."""
    passages = [prompt[-1]["content"].partition(" ")[2].split() for prompt in prompts]
    return [
        f"Question: What about {' '.join(words[::2])}?\nAnswer: {' '.join(words)}"
        for words in passages
    ]


def write_instructions(prompts: list[Prompt]) -> list[str]:
    """Return instructions that echo each prompt's themes."""
    return [
        f"Emphasize{prompt[-1]['content'].rpartition('Themes:')[2]}."
        for prompt in prompts
    ]

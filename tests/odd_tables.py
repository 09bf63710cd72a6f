"""Small test tables of edge-case rows. All texts, chat turns and malformed JSON are synthetic."""

import json
import math

from tests.support import at

MAX_BIGINT = 2**63 - 1
GATEWAY_TEXT = "Rotate the gateway token every ninety days or sooner. Never share a gateway token!\nLogs list who did."
BUCKET_TEXT = "Each bucket keeps up to 500 files in every region.  Billing counts files after day 30... Really?"
RESPONSE_MARKER_TEXT = (
    "Replies start with a marker\nResponse: like this one here. Then they end."
)
UNICODE_TEXT = "Ve\u0301lorive\u0301 ミロユユ ЗОТЕ snake_case\xa0word 🚧 x² done"
LONG_TEXT = " ".join(
    f"Sentence {n} mentions widget{n} and nothing else at all." for n in range(400)
)


def make_state_json(
    k=5,
    instructions="",
    demos=(),
    prefixes=("Context:", "Question:", "Response:"),
    **json_kwargs,
):
    signature = {
        "instructions": instructions,
        "fields": [{"prefix": p, "description": "d"} for p in prefixes],
    }
    generator = {
        "traces": [],
        "train": [],
        "demos": demos,
        "signature": signature,
        "lm": None,
    }
    versions = {"dependency_versions": {"runtime": "7.2"}}
    return json.dumps(
        {"retriever": {"k": k}, "response_generator": generator, "metadata": versions},
        **json_kwargs,
    )


def make_chunk_line(key, text, source="a.html", **extra_fields):
    return json.dumps(
        {"chunk_index": key, "page_content": text, "source": source, **extra_fields}
    )


def chat(*contents, role="user"):
    return [{"role": role, "content": content} for content in contents]


def make_request_row(request_id, body, hits=(), when=0, **overrides):
    return {
        "request_id": request_id,
        "user_id": 1,
        "conversation_id": request_id,
        "program_id": 1,
        "requested_at": at(minutes=when),
        "logged_at": at(days=9),
        "request_json": (
            body if body is None or isinstance(body, str) else json.dumps(body)
        ),
        "status_code": 200,
        "latency_ms": 100,
        "hits": hits
        and [hit and {"chunk_id": hit[0], "score": hit[1]} for hit in hits],
        "response": "Rotate the token; the bucket is purple.",
    } | overrides


def span(
    span_id, request_id, parent_span_id, step, start_seconds, end_seconds, **overrides
):
    return {
        "span_id": span_id,
        "request_id": request_id,
        "parent_span_id": parent_span_id,
        "user_id": 1,
        "step": step,
        "started_at": at(seconds=start_seconds),
        "ended_at": None if end_seconds is None else at(seconds=end_seconds),
    } | overrides


def make_model_output(completion, prompt_tokens=10, completion_tokens=5):
    usage = {"prompt_tokens": prompt_tokens, "completion_tokens": completion_tokens}
    return json.dumps({"completion": completion, "usage": usage})


def pad_vector(*values, length=64):
    return [*values] + [0.0] * (length - len(values))


EXPORT_LINES = [
    (
        "altavo",
        make_chunk_line(1, GATEWAY_TEXT, metadata={"title": "Gateways", "tags": ["x"]}),
    ),
    ("altavo", make_chunk_line(1, GATEWAY_TEXT)),
    ("altavo", make_chunk_line(2, BUCKET_TEXT.upper(), metadata="not an object")),
    ("altavo", make_chunk_line(MAX_BIGINT, UNICODE_TEXT, None, word_count=1.5)),
    ("altavo", make_chunk_line(MAX_BIGINT + 1, "too large")),
    ("altavo", make_chunk_line("7", "quoted key")),
    ("altavo", make_chunk_line(7.0, "fractional key")),
    ("altavo", make_chunk_line(8, 5)),
    ("altavo", make_chunk_line(8, "listed source", ["a.html"])),
    ("altavo", make_chunk_line(None, "no key", flag=True)),
    ("brumel", make_chunk_line(9, "one text")),
    ("brumel", make_chunk_line(9, "another text")),
    ("brumel", make_chunk_line(6, None) + "\r"),
    ("brumel", make_chunk_line(10, " \t\x0b")),
    ("brumel", make_chunk_line(11, "trailing text") + " x"),
    ("brumel", make_chunk_line(12, "a") + make_chunk_line(13, "b")),
    ("brumel", make_chunk_line(12, "a") + "," + make_chunk_line(13, "b")),
    ("brumel", make_chunk_line(12, "a") + "]"),
    ("brumel", f"[{make_chunk_line(14, 'in a list')}]"),
    ("brumel", make_chunk_line(15, "cut off")[:-9]),
    ("brumel", "{'chunk_index': 16}"),
    ("brumel", '{"Chunk_Index": 17}'),
    ("brumel", "null"),
    ("brumel", ""),
    ("brumel", " \t\r"),
    ("brumel", "\xa0"),
    ("cirrox", "{}"),
    ("qa", "Question,Answer"),
    ("qa", '"How, exactly?","Like ""this""'),
    ("qa", ""),
    ("qa", 'and so."\r'),
]

EDGE_CASE_TABLES = {
    "upload_lines": [
        (n, feed, f"{feed}/my file.txt", text)
        for n, (feed, text) in enumerate(EXPORT_LINES)
    ],
    "doc_chunks": [
        (1, GATEWAY_TEXT, "a.html"),
        (1, GATEWAY_TEXT, "a.html"),
        (2, BUCKET_TEXT, "b.html"),
        (3, GATEWAY_TEXT, "c.html"),
        (4, "one", "a.html"),
        (4, "one", None),
        (5, "?!", None),
        (6, None, "a.html"),
        (7, LONG_TEXT, "long.html"),
        (8, RESPONSE_MARKER_TEXT, "d.html"),
        (20, BUCKET_TEXT, "e.html"),
        (21, None, None),
        (21, "", None),
        (-MAX_BIGINT, UNICODE_TEXT, "f.html"),
        (None, "keyless", "a.html"),
        (None, "keyless", "a.html"),
        (None, None, None),
    ],
    "chunk_changes": [
        (
            1,
            1,
            1,
            "update",
            "Gateway token rules changed.",
            "a.html",
            at(minutes=1),
            at(days=3),
        ),
        (2, 1, 2, "delete", None, None, at(minutes=30), at(minutes=31)),
        (2, 1, 2, "delete", None, None, at(minutes=30), at(minutes=31)),
        (3, 2, 3, "delete", None, None, at(minutes=0), at(minutes=31)),
        (4, 2, 3, "insert", "A bucket is back.", None, at(minutes=0), at(minutes=31)),
        (5, 3, 4, "update", None, "c.html", at(hours=5), at(hours=4, microseconds=1)),
        (6, 99, 5, "update", "Rotate a token.", "new.html", at(days=1), at(days=1)),
        (7, 98, 5, "delete", None, None, at(days=1), at(days=1)),
        (8, None, 9, "insert", "keyless", None, at(days=1), at(days=1)),
        (9, None, 6, "insert", "keyless", None, at(days=1), at(days=2)),
        (
            10,
            8,
            7,
            "update",
            RESPONSE_MARKER_TEXT,
            "moved.html",
            at(days=2),
            at(days=2),
        ),
    ],
    "index_entries": [
        (1, GATEWAY_TEXT, "a.html", "embed-v2", pad_vector(1, 1)),
        (2, BUCKET_TEXT, "b.html", "embed-v1", pad_vector(1, length=48)),
        (3, GATEWAY_TEXT, "c.html", "embed-v2", None),
        (4, "stale", None, "embed-v2", pad_vector(2, 2)),
        (5, "?!", None, "embed-v2", pad_vector()),
        (6, None, "a.html", "embed-v2", None),
        (7, LONG_TEXT, "long.html", "embed-v2", pad_vector(-1, 0.5)),
        (8, RESPONSE_MARKER_TEXT, "d.html", "embed-v2", pad_vector(math.nan, 1)),
        (9, "", "d.html", "embed-v2", pad_vector(math.inf)),
        (10, GATEWAY_TEXT, "a.html", "embed-v2", pad_vector(None, 1)),
        (11, "Tiny numbers.", "a.html", "embed-v2", pad_vector(1e-30, 0, 3e-30)),
        (12, "Huge numbers.", "a.html", "embed-v2", pad_vector(1e30, 3e30)),
        (13, "No numbers.", "a.html", "embed-v2", []),
        (-MAX_BIGINT, UNICODE_TEXT, "f.html", "embed-v2", pad_vector(0, 0, 1)),
    ],
    "search_requests": [
        (1, at(), "Rotate, rotate the GATEWAY!", 5, "embed-v2", pad_vector(3, 3)),
        (2, at(), UNICODE_TEXT, None, "embed-v2", pad_vector(0, -1)),
        (3, at(), "", 0, "embed-v2", pad_vector(1)),
        (4, at(), None, -1, "embed-v2", pad_vector(1)),
        (5, at(), "all of them", 2**31 - 1, "embed-v2", pad_vector(1, 2, 3)),
        (6, at(), "old model", 2, "embed-v1", pad_vector(-1, length=48)),
        (7, at(), "cut off", 5, "embed-v2", pad_vector(1, length=48)),
        (8, at(), "zero", 5, "embed-v2", pad_vector()),
        (9, at(), "missing", 5, "embed-v2", None),
        (10, at(), "empty", 5, "embed-v2", []),
        (11, at(), "not a number", 5, "embed-v2", pad_vector(math.nan)),
        (MAX_BIGINT, at(), "one", 1, "embed-v2", pad_vector(1, 1)),
    ],
    "qa_pairs": [
        (
            1,
            "How often do I rotate the gateway token?",
            "Rotate the gateway token every ninety days.",
        ),
        (
            2,
            " how OFTEN\tdo I rotate the gateway token? ",
            "Never share a gateway token! Logs list who did.",
        ),
        (3, "When does billing count files?", "Billing counts files after day 30."),
        (4, "What marker do replies start with?", None),
        (
            5,
            "Which sentence mentions widget399?",
            "Sentence 399 mentions widget399 and nothing else at all.",
        ),
        (6, None, "No question."),
        (7, " \n", " "),
        (8, "???", ""),
        (9, "ミロユユ зоте", UNICODE_TEXT),
        (
            -MAX_BIGINT,
            "When does billing count files?",
            "Billing counts files after day 30.",
        ),
    ],
    "eval_set": [
        (
            1,
            chat("Hi", "Rotate the gateway token?"),
            "Rotate the gateway token every ninety days.",
            ["a.html"] * 2,
        ),
        (
            2,
            chat("Billing of files", role="assistant"),
            None,
            ["gone.html", None, "b.html"],
        ),
        (3, chat(None), "Anything.", [None]),
        (4, [], "", []),
        (5, None, "Anything.", ["a.html"]),
        (6, [None], "Anything.", None),
        (
            7,
            chat("Who may share a token?"),
            "Never share a gateway token! Logs list who did.",
            ["c.html"],
        ),
    ],
    "judged_responses": [
        (1, 1, 1, 1, "Wrong.", ["b.html"], "NO", None, at()),
        (
            2,
            1,
            1,
            1,
            "rotate the GATEWAY token",
            [None, "b.html", "a.html", "a.html"],
            "YES",
            None,
            at(),
        ),
        (3, 1, 1, 2, None, None, None, "timeout", at()),
        (4, 1, 1, 3, "", [], "yes", None, at()),
        (5, 1, 1, 7, "Never share a gateway token!", ["c.html"], "NO", None, at()),
        (6, 2, 2, 1, "Wrong.", None, "NO", None, at()),
        (7, 2, 2, 2, "Billing.", ["x"] * 5 + ["b.html"], "YES", "late", at()),
        (8, 2, 2, 3, "Anything goes, really.", [None], "NO", None, at()),
        (9, 2, 2, 4, "", ["a.html"], "YES ", None, at()),
        (10, 3, 2, 99, "Anything.", ["a.html"], "NO", None, at()),
        (11, 4, 2, 1, "Rotate it.", ["a.html"], "YES", None, at()),
    ],
    "saved_programs": [
        (1, at(), make_state_json(indent=2)),
        (
            2,
            at(days=1),
            make_state_json(
                2**40,
                'Mention logs,\n"billing" and who.',
                [
                    {"response": "One. Two! Three?"},
                    {"context": "c", "question": "q", "response": "One. Two."},
                    {},
                ],
                ("P:", "", "$1 \\d"),
                sort_keys=True,
            ),
        ),
        (
            0,
            at(days=1),
            make_state_json(1, demos=[{"question": "q", "response": None}]),
        ),
        (4, at(days=2), make_state_json()[:-20]),
        (5, at(days=2), make_state_json() + "}"),
        (6, at(days=2), make_state_json(k=0)),
        (7, at(days=2), make_state_json(k="5")),
        (8, at(days=2), make_state_json(instructions=None)),
        (9, at(days=2), make_state_json(prefixes=("A:", "B:"))),
        (10, at(days=2), make_state_json(prefixes=("A:", "B:", 3))),
        (11, at(days=2), make_state_json(demos=None)),
    ],
    "inference_log": [
        make_request_row(
            1,
            {"messages": chat("Hi", "Rotate the gateway token?")},
            [(1, 0.9), (3, None), (1, 0.2), (77, 0.1)],
        ),
        make_request_row(
            1,
            {"messages": chat("Hi", "Rotate the gateway token?")},
            [(1, 0.9), (3, None), (1, 0.2), (77, 0.1)],
        ),
        make_request_row(
            2,
            chat(" rotate the\tgateway TOKEN? "),
            [None, (None, 0.3), (2, 0.1), (1, 0.1)],
            30,
            program_id=2,
        ),
        make_request_row(
            3,
            chat("What marker do replies start with?"),
            [(8, 0.49)],
            60.001,
            latency_ms=None,
        ),
        make_request_row(
            4,
            chat("Billing of files", role="User"),
            [(6, 0.5), (9, 0.1)],
            10,
            program_id=None,
            user_id=None,
        ),
        make_request_row(
            5, chat(""), [(5, 0.1)], 24 * 60 - 0.001, program_id=4, response=""
        ),
        make_request_row(
            6,
            chat("Hi", None),
            None,
            24 * 60,
            status_code=400,
            response=None,
            conversation_id=None,
        ),
        make_request_row(
            7,
            chat(5),
            [(2, 0.1)],
            8 * 24 * 60,
            status_code=503,
            user_id=None,
            conversation_id=None,
        ),
        make_request_row(8, chat([{"text": "Hi"}]), user_id=2),
        make_request_row(
            9,
            ["Hi", {"role": "user", "content": "Which sentence mentions widget7?"}],
            [(7, 0.2)],
            user_id=2,
        ),
        make_request_row(
            10, [json.dumps({"role": "user", "content": "Hi"})], status_code=499
        ),
        make_request_row(11, {"messages": "Hi"}, status_code=302),
        make_request_row(12, {"messages": {"role": "user", "content": "Hi"}}),
        make_request_row(13, {"messages": []}),
        make_request_row(14, {"messages": None}),
        make_request_row(15, "null"),
        make_request_row(16, json.dumps(json.dumps(chat("Hi")))),
        make_request_row(17, json.dumps(chat("Hi"))[:-3]),
        make_request_row(18, json.dumps(chat("Hi")) + "]"),
        make_request_row(19, ""),
        make_request_row(20, None),
        make_request_row(21, [None, {"role": ["user"], "content": "Hi"}]),
        make_request_row(
            MAX_BIGINT,
            chat(UNICODE_TEXT),
            [(-MAX_BIGINT, None)],
            -60 * 24 * 365 * 60,
            response=UNICODE_TEXT.upper(),
        ),
    ],
    "review_feedback": [
        (1, 1, 1, at(hours=1), False, "Rotate it monthly.", None),
        (2, 1, 1, at(hours=1), True, " \n", None),
        (2, 1, 1, at(hours=1), True, " \n", None),
        (3, 1, 2, at(), False, None, None),
        (4, 1, None, at(microseconds=-1), True, None, None),
        (5, 1, None, at(minutes=5), False, None, None),
        (6, 1, 3, at(hours=168), None, None, "no vote"),
        (
            7,
            2,
            1,
            at(hours=168, minutes=30, microseconds=1),
            True,
            "Rotate it weekly.",
            None,
        ),
        (8, 2, 2, at(hours=2), True, None, None),
        (9, 3, 4, at(hours=2), False, "With a marker.", None),
        (10, 5, 1, at(days=1), True, "For an empty question.", None),
        (11, 404, 1, at(), True, "For an unknown request.", None),
        (12, None, 1, at(), True, "For no request.", None),
    ],
    "request_spans": [
        span(1, 1, None, "root", 3590, 3700),
        span(1, 1, None, "root", 3590, 3700),
        span(2, 1, 1, "retrieve", 3580, 3620.000001),
        span(3, 1, 1, "predict", 3595, 3605),
        span(4, 1, 3, "format", 3595, 3595),
        span(5, 1, 3, "lm_call", 3599, 7200, error_text="timeout"),
        span(6, 1, 3, "predict", 3600, 3800),
        span(
            7,
            1,
            6,
            "lm_call",
            3600,
            3601,
            outputs=make_model_output("Hm.\nResponse: a\n b \nResponse: c"),
        ),
        span(
            7,
            1,
            6,
            "lm_call",
            3600,
            3601,
            outputs=make_model_output("Hm.\nResponse: a\n b \nResponse: c"),
        ),
        span(8, 1, 6, "parse", 3601, 3600),
        span(
            9,
            1,
            1,
            "lm_call",
            3601,
            3650,
            outputs=make_model_output("Response:", "10"),
            user_id=None,
        ),
        span(10, 2, None, "root", 0, None, error_text="boom"),
        span(
            11,
            2,
            10,
            "lm_call",
            86400,
            86401,
            outputs=make_model_output(" Response: a", 1.5),
            error_text="boom",
        ),
        span(12, 3, 1, "lm_call", 0, 1, outputs=make_model_output(5, 2**40)),
        span(
            13, 3, 12, "lm_call", 0, 0, outputs=make_model_output("Response: cut")[:-4]
        ),
        span(14, 4, 15, "Root", 0, 1, error_text=""),
        span(15, 4, 14, "odd/step", 0, 1),
        span(
            16,
            4,
            15,
            "lm_call",
            0,
            None,
            outputs='{"completion": "response: a", "usage": 7}',
        ),
        span(17, 4, 17, "parse", 0, None, error_text="own parent"),
        span(18, 4, None, "root", 0, 1),
        span(19, 5, None, "root", 0, 1),
        span(20, 5, 404, "retrieve", 0, 1),
        span(21, 6, None, "root", 0, 1),
        span(22, 7, None, "root", 0, 1, error_text="boom"),
        span(23, 7, None, "root", 0, 2),
        span(24, 404, None, "root", 0, 1),
    ],
    "documents": [
        *[
            (n, "\n ".join(f"W{word}," for word in range(n)))
            for n in (0, 1, 40, 41, 200, 201, 360, 361)
        ],
        (-1, None),
        (-2, " \x0b\x0c"),
        (-3, UNICODE_TEXT),
        (-4, UNICODE_TEXT),
        (-5, "- -"),
    ],
    "benchmark": [(1, "w199 w200 w201"), (2, UNICODE_TEXT), (3, "...")],
    "conversations": [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Hello"),
        (1, 1, "assistant", "Hello"),
        (1, None, "user", "Unnumbered"),
        (2, 5, "user", "～"),
        (2, 5, "user", "🚧"),
        (2, 5, None, "No role"),
        (3, None, None, None),
    ],
}

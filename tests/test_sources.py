"""Tests for readers and writers. All CSV files and corrupt lines are synthetic."""

import csv
import io
import json
import math
import os
import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from askloom.operators.chunks import (
    align_columns,
    drop_metadata,
    rename_chunk_key,
    union_sources,
)
from askloom.plans import corpus, optimization
from askloom.program import BASELINE_PROGRAM, Demo, iterate_programs, create_programs_df
from askloom.sources.catalog import (
    overwrite_table,
    restore_table,
    save_eval_set,
    scan_table,
)
from askloom.sources.chunk_files import (
    get_invalid_lines,
    get_valid_records,
    read_chunks_jsonl,
)
from askloom.sources.folders import read_latest_version
from askloom.sources.program_files import save_or_load_programs, read_program_file
from askloom.sources.qa_sheets import assign_record_numbers, read_qa_csv
from askloom.sources.uploads import land_sheets
from tests.odd_tables import make_chunk_line, make_state_json
from tests.support import (
    assert_same_rows,
    create_df,
    read_table_rows,
    to_sorted_tuples,
    write_tables,
)


def random_csv_text(seed, n_records):
    """Generate CSV text with edge-case fields and mixed line endings."""
    rng = random.Random(seed)

    def random_field():
        if rng.random() < 0.4:
            return rng.choice(["", " ", "plain", '5" disk', "back\\", "#hash"])
        value = "".join(
            rng.choices(
                ["a", " ", ",", '"', "\n", "\r\n", "\\", "é"], k=rng.randrange(7)
            )
        )
        return '"' + value.replace('"', '""') + '"'

    records = [
        ",".join(random_field() for _ in range(rng.choice([1, 2, 2, 2, 3])))
        for _ in range(n_records)
    ]
    return "".join(
        record + rng.choice(["\n", "\r\n", "\n\r\n"])
        for record in ["", "Question,Answer", *records]
    )


def count_records(sheets):
    """Count the occurrences of each record, using Python's CSV reader as the reference parser."""
    record_counts = Counter()
    for text in sheets.values():
        rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row][1:]
        record_counts.update(
            tuple(field or None for field in [*row, ""][:2]) for row in rows
        )
    return record_counts


def to_upload_rows(sheets):
    lines = [
        (name, line)
        for name, text in sheets.items()
        for line in text.removesuffix("\n").split("\n")
    ]
    return [(3 * n - 100, "qa", name, line) for n, (name, line) in enumerate(lines)][
        ::-1
    ]


def test_reads_jsonl_with_explicit_or_inferred_schema(spark, tmp_path):
    valid_line = '{"source": "a", "chunk_index": 1, "page_content": "x", "words": 2, "metadata": {"lang": "en"}}'
    (tmp_path / "part one.jsonl").write_text(valid_line + "\n{oops\n\n")
    explicit_schema_df = read_chunks_jsonl(spark, str(tmp_path))
    assert [tuple(row) for row in get_valid_records(explicit_schema_df).collect()] == [
        (1, "x", "a", {"lang": "en"})
    ]
    assert to_sorted_tuples(get_invalid_lines(explicit_schema_df)) == [
        ("part one.jsonl", "malformed", "{oops")
    ]
    inferred_row = get_valid_records(
        read_chunks_jsonl(spark, str(tmp_path), schema=None)
    ).first()
    assert (inferred_row.words, inferred_row.metadata.lang) == (2, "en")


def test_feeds_are_unioned_by_name_and_keep_duplicates(spark):
    left_df = create_df(
        spark, "source string, chunk_index bigint, metadata string", [("a", 1, "m")]
    )
    right_df = create_df(spark, "chunk_index bigint, source string", [(1, "a")])
    union_df = rename_chunk_key(
        union_sources(
            *[align_columns(drop_metadata(feed)) for feed in (left_df, right_df)]
        )
    )
    assert union_df.columns == ["unique_chunk_index", "source"]
    assert to_sorted_tuples(union_df) == [(1, "a"), (1, "a")]
    with pytest.raises(AnalysisException):
        union_sources(left_df, right_df)


def test_ingestion_overwrites_table_and_loads_or_quarantines_every_line(
    spark, odd_dir, workspace
):
    first_load_df = corpus.ingest_chunk_files(spark, odd_dir, workspace)
    corpus.ingest_chunk_files(spark, odd_dir, workspace)
    assert_same_rows(
        scan_table(spark, workspace.catalog, workspace.schema, workspace.chunk_table),
        first_load_df,
    )
    quarantined_df = read_latest_version(spark, workspace.path(corpus.BAD_LINES_PATH))
    lines = [
        row["line_text"]
        for row in read_table_rows(odd_dir, "upload_lines")
        if row["feed"] != "qa"
    ]
    assert first_load_df.count() + quarantined_df.count() == sum(
        1 for line in lines if line.strip(" \t\r")
    )
    assert {row.file_name for row in quarantined_df.collect()} == {
        "altavo/my file.txt",
        "brumel/my file.txt",
    }
    assert (
        dict(spark.sql("SHOW TBLPROPERTIES askloom.doc_chunks").collect())[
            "askloom.changeTracking"
        ]
        == "true"
    )


def test_reads_csv_with_crlf_and_space_in_file_name(spark, tmp_path):
    (tmp_path / "Help desk.csv").write_bytes(
        b'Question,Answer\r\n"a, ""b""","c\nd\\"\r\nsame,\r\nsame,\r\n'
    )
    assert to_sorted_tuples(read_qa_csv(spark, str(tmp_path / "Help desk.csv"))) == [
        ("Help desk.csv#1", 'a, "b"', "c\nd\\"),
        ("Help desk.csv#2", "same", None),
        ("Help desk.csv#3", "same", None),
    ]


def test_columns_are_resolved_from_each_file_header(spark, set_limits, tmp_path):
    set_limits(recordsPerPart=1)
    sheets = {
        "a": 'Id,"Last\nedit",Question,Answer\n7,,q1,a1\n8,,q2,a2\n',
        "b": "\ufeffanswer,question\na3,q3\n",
    }
    records = optimization.read_qa_sheets(
        spark, write_tables(tmp_path / "good", upload_lines=to_upload_rows(sheets))
    )
    assert [row[1:] for row in to_sorted_tuples(records)] == [
        ("q1", "a1"),
        ("q2", "a2"),
        ("q3", "a3"),
    ]
    missing_column_dir = write_tables(
        tmp_path / "bad", upload_lines=to_upload_rows({"c": "Question,Reply\nq,a\n"})
    )
    with pytest.raises(Exception, match="has no column Answer"):
        optimization.load_curated_examples(spark, missing_column_dir)


def test_train_test_split_is_independent_of_part_file_size(
    spark, sample_dir, set_limits
):
    single_part_rows = to_sorted_tuples(
        optimization.load_curated_examples(spark, sample_dir)
    )
    set_limits(recordsPerPart=17)
    assert (
        to_sorted_tuples(optimization.load_curated_examples(spark, sample_dir))
        == single_part_rows
    )


def test_chunk_rows_include_feed_and_all_metadata(spark, tmp_path):
    line = (
        1,
        "my feed/2",
        "a.jsonl",
        make_chunk_line(1, "x", metadata={"title": "T", "lang": "en"}),
    )
    row = corpus.read_chunk_files(
        spark, write_tables(tmp_path, upload_lines=[line])
    ).first()
    assert (row.feed, row.metadata) == ("my feed/2", {"title": "T", "lang": "en"})


def test_overwrite_preserves_catalog_entry_and_table_properties(spark, workspace):
    overwrite_table(spark.range(2), workspace, "steady", {"first": "load"})
    assert overwrite_table(spark.range(5), workspace, "steady").count() == 5
    assert (
        dict(spark.sql("SHOW TBLPROPERTIES askloom.steady").collect())["first"]
        == "load"
    )


def test_splitting_csv_into_part_files_preserves_all_records(
    spark, set_limits, tmp_path
):
    set_limits(recordsPerPart=100)
    sheets = {
        f"qa/Tab é [50%] {'long ' * 60}{n}.csv": random_csv_text(n, 150 * n)
        for n in range(4)
    }
    landing_dir = land_sheets(
        create_df(spark, "upload_lines", to_upload_rows(sheets)), str(tmp_path)
    )
    records = read_qa_csv(spark, landing_dir).collect()
    assert Counter(tuple(row)[1:] for row in records) == count_records(sheets)
    assert len({row.example_id for row in records}) == len(records)


@pytest.mark.parametrize("lines_per_block", [1, 7, 40])
def test_record_numbers_are_independent_of_block_size(
    spark, set_limits, lines_per_block
):
    lines = create_df(
        spark,
        "upload_lines",
        to_upload_rows({"a": random_csv_text(5, 200), "b": random_csv_text(6, 200)}),
    )
    single_block_df = assign_record_numbers(lines)
    set_limits(linesPerBlock=lines_per_block)
    assert_same_rows(assign_record_numbers(lines), single_block_df)


def test_curated_examples_match_csv_records_with_deterministic_70_30_split(
    spark, sample_dir
):
    sheets = defaultdict(str)
    for row in sorted(
        read_table_rows(sample_dir, "upload_lines"), key=lambda row: row["line_id"]
    ):
        if row["feed"] == "qa":
            sheets[row["file_name"]] += row["line_text"] + "\n"
    examples = to_sorted_tuples(optimization.load_curated_examples(spark, sample_dir))
    assert Counter(row[:2] for row in examples) == count_records(sheets)
    assert abs(
        sum(row[2] == "train" for row in examples) - 0.7 * len(examples)
    ) <= 2 * math.sqrt(len(examples))
    assert (
        to_sorted_tuples(optimization.load_curated_examples(spark, sample_dir))
        == examples
    )


def test_duplicate_records_are_assigned_to_splits_independently(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        upload_lines=to_upload_rows({"a": "Question,Answer\n" + "q,a\n" * 900}),
    )
    n_train = (
        optimization.load_curated_examples(spark, data_dir)
        .filter("split = 'train'")
        .count()
    )
    assert abs(n_train - 630) <= 60


def test_table_can_be_overwritten_from_itself_and_restored_to_catalog(spark, workspace):
    workspace = replace(workspace, schema="replaced")
    stored_df = overwrite_table(spark.range(3), workspace, "numbers", {"it's": "a\\b"})
    assert (
        dict(spark.sql("SHOW TBLPROPERTIES replaced.numbers").collect())["it's"]
        == "a\\b"
    )
    overwrite_table(stored_df.selectExpr("id * 2 AS doubled"), workspace, "numbers")
    assert to_sorted_tuples(spark.table("replaced.numbers")) == [(0,), (2,), (4,)]
    spark.sql("DROP TABLE replaced.numbers")
    restore_table(spark, workspace, "numbers")
    assert to_sorted_tuples(spark.table("replaced.numbers")) == [(0,), (2,), (4,)]


def test_workspace_root_can_be_relative_path(spark, workspace):
    relative_workspace = replace(workspace, root=os.path.relpath(workspace.root))
    assert overwrite_table(spark.range(3), relative_workspace, "nearby").count() == 3


def test_failed_overwrite_preserves_previous_table(spark, workspace):
    overwrite_table(spark.range(3), workspace, "survivor")
    with pytest.raises(Exception, match="midway"):
        overwrite_table(
            spark.range(3).selectExpr("CAST(raise_error('midway') AS BIGINT) AS id"),
            workspace,
            "survivor",
        )
    assert spark.table("askloom.survivor").count() == 3


def test_eval_set_round_trips_and_rejects_schema_mismatches(spark, odd_dir, workspace):
    records = read_table_rows(odd_dir, "eval_set")
    stored_df = save_eval_set(spark, records, workspace)
    assert (
        sorted(stored_df.toArrow().to_pylist(), key=lambda record: record["eval_id"])
        == records
    )
    with pytest.raises(ValueError, match="messages"):
        save_eval_set(spark, stored_df.drop("messages"), workspace)
    with pytest.raises(AnalysisException):
        save_eval_set(
            spark,
            stored_df.withColumn("messages", stored_df.expected_response),
            workspace,
        )


def test_programs_round_trip_through_save_and_load(spark, tmp_path):
    demos = (Demo('What "is"\nthis?', "A test 🚧", "c:\\path"), Demo("q", "r"), Demo())
    programs = [
        BASELINE_PROGRAM,
        replace(
            BASELINE_PROGRAM,
            program_id=-7,
            k=3,
            demos=demos,
            dependency_versions={"a": "1"},
        ),
    ]
    save_or_load_programs(spark, str(tmp_path), create_programs_df(spark, programs))
    assert (
        sorted(
            iterate_programs(save_or_load_programs(spark, str(tmp_path))),
            key=lambda p: -p.program_id,
        )
        == programs
    )
    saved_state = json.loads(next(tmp_path.glob("*/program_id=-7/*.json")).read_text())[
        "response_generator"
    ]
    assert saved_state["demos"][1] == {"question": "q", "response": "r"}
    assert (saved_state["traces"], saved_state["train"], saved_state["lm"]) == (
        [],
        [],
        None,
    )


def test_read_program_file_accepts_multiline_json_and_rejects_malformed_files(
    spark, tmp_path
):
    (tmp_path / "good.json").write_text(
        make_state_json(3, "Be brief.", [{"question": "q", "response": "r"}], indent=2)
    )
    program = read_program_file(spark, str(tmp_path / "good.json"))
    assert (program.k, program.instructions, program.demos) == (
        3,
        "Be brief.",
        (Demo("q", "r"),),
    )
    for n, text in enumerate(
        [
            make_state_json()[:-5],
            make_state_json(demos=["text"]),
            make_state_json(demos=[{"question": 5}]),
        ]
    ):
        (tmp_path / f"bad{n}.json").write_text(text)
        with pytest.raises(ValueError, match="readable"):
            read_program_file(spark, str(tmp_path / f"bad{n}.json"))

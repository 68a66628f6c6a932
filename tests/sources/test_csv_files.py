"""CSV read and write tests against Python's csv module. All edge-case text is synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import length, transform

from quayside.session import overriding
from quayside.sources import csv_files
from quayside.sources.tables import from_records
from tests.compare import assert_same_rows

FRAGMENTS = ["a", " ", ",", '"', "\n", "\r\n", "\r", "\\", "\t", "NA", "é🙂", "#", "'"]


def make_edge_case_records(
    seed: int, count: int, field_counts: list[int]
) -> list[list[str]]:
    rng = random.Random(seed)
    return [
        [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 4)))
            for _ in range(rng.choice(field_counts))
        ]
        for _ in range(count)
    ]


def test_split_files_parses_all_records_from_csv_writer(spark):
    texts, expected = [], []
    for file_id in range(60):
        records = make_edge_case_records(file_id, 12, [3, 3, 3, 2, 4]) + [
            ['"' * 50_000, "x" * 99_999, ""]
        ]
        buffer = io.StringIO()
        quoting = csv.QUOTE_ALL if file_id % 5 == 0 else csv.QUOTE_MINIMAL
        line_ending = ["\n", "\r\n", "\r\n\r\n"][file_id % 3]
        csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(
            ["abc", *records]
        )
        texts.append(
            (file_id, csv_files.BYTE_ORDER_MARK * (file_id % 2) + buffer.getvalue())
        )
        expected += [
            (file_id, record_number, record, None if len(record) == 3 else "RAGGED")
            for record_number, record in enumerate(records, start=1)
        ]
    result_df = csv_files.split_files(
        from_records(spark, texts, "file_id int, csv_text string"), "abc"
    )
    assert_same_rows(
        result_df.withColumn("fields", transform("fields", csv_files.unquote)), expected
    )


def test_rejects_entire_file_with_missing_or_mismatched_header(spark):
    cases = {None: "EMPTY", "\r\n": "EMPTY", csv_files.BYTE_ORDER_MARK: "EMPTY"}
    cases |= {
        "b,a\n1,2": "REORDERED",
        "a,B\n1,2": "BAD_HEADER",
        "a,b,\n1,2,": "BAD_HEADER",
    }
    texts_df = from_records(
        spark, enumerate([*cases, "a,b\r\n"]), "file_id int, csv_text string"
    )
    rejected_df = csv_files.split_files(texts_df, "ab").select("file_id", "refusal")
    assert_same_rows(rejected_df, enumerate(cases.values()))


def test_written_csv_round_trips_through_python_and_spark(spark, tmp_path):
    records = make_edge_case_records(7, 600, [3])
    df = from_records(spark, records, "a string, b string, c string")
    output_dir = tmp_path / "out"
    csv_files.write_csv(df.repartition(3), str(output_dir))

    parsed_records = []
    for path in output_dir.glob("*.csv"):
        assert path.read_bytes().startswith("a,b,c\n".encode("utf-8-sig"))
        with path.open(newline="", encoding="utf-8-sig") as file:
            parsed_records += list(csv.reader(file))[1:]
    assert_same_rows(parsed_records, records)
    assert_same_rows(
        csv_files.read_written_csv(spark, str(output_dir), df.schema),
        [[field or None for field in record] for record in records],
    )


@pytest.fixture
def read_in_pieces(spark, tmp_path, monkeypatch):
    """Return a CSV reader for ``tmp_path`` that splits files larger than 5 KB into chunks."""
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 5000)
    monkeypatch.setattr(csv_files, "LINES_PER_PIECE", 7)

    def read_chunked():
        with overriding(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
            texts_df = csv_files.read_csv_texts(spark, str(tmp_path))
        assert texts_df.filter(length("csv_text") > 5000).isEmpty()
        return csv_files.split_files(texts_df, "abc").select(
            transform("fields", csv_files.unquote)
        )

    return read_chunked


def test_chunked_read_preserves_record_boundaries(tmp_path, read_in_pieces):
    multiline_records = [["x", "line\n" * 30, '",' * 3 + "\n" * 20]]
    records_by_file = {
        "large": make_edge_case_records(8, 3000, [3]) + multiline_records,
        "small": make_edge_case_records(9, 5, [3]),
    }
    for name, records in records_by_file.items():
        with (tmp_path / f"{name}.csv").open(
            "w", newline="", encoding="utf-8-sig"
        ) as file:
            csv.writer(file).writerows(["abc", *records])
    assert_same_rows(
        read_in_pieces(), zip(records_by_file["large"] + records_by_file["small"])
    )


def test_chunked_read_handles_quote_in_unquoted_field(tmp_path, read_in_pieces):
    text = 'a,b,c\n1,55" TV,2\n' + "x,y,z\n" * 2000 + '3,"two\nlines",4\n' * 50
    (tmp_path / "sloppy.csv").write_text(text)
    assert_same_rows(read_in_pieces(), zip(list(csv.reader(io.StringIO(text)))[1:]))


def test_unterminated_quote_does_not_prevent_chunking(tmp_path, read_in_pieces):
    text = 'a,b,c\n1,"two\nlines",2\n3,"never closed,4\n' + 'x,"",z\n' * 2000
    (tmp_path / "torn.csv").write_text(text)
    records = [
        ["1", "two\nlines", "2"],
        ["3", '"never closed', "4"],
        *[["x", "", "z"]] * 2000,
    ]
    assert_same_rows(read_in_pieces(), zip(records))


def test_chunked_and_whole_file_reads_agree_on_random_quoting(
    spark, tmp_path, monkeypatch
):
    for seed in range(30):
        fragments = random.Random(seed).choices(
            ['"', '""', ",", "\n", "x"], [1, 3, 9, 9, 9], k=200
        )
        (tmp_path / f"{seed}.csv").write_text("a,b,c\n" + "".join(fragments))

    def parse_files():
        return csv_files.split_files(
            csv_files.read_csv_texts(spark, str(tmp_path)), "abc"
        )

    whole_file_records = parse_files().collect()
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 50)
    monkeypatch.setattr(csv_files, "LINES_PER_PIECE", 2)
    assert_same_rows(parse_files(), whole_file_records)


def test_chunked_and_whole_file_reads_agree_on_records_and_rejections(
    spark, tmp_path, monkeypatch
):
    body = '1,2,3\nragged\n\n4,"5\n",6\r\n' * 40
    bom = csv_files.BYTE_ORDER_MARK
    texts = [
        bom + "\n" * 100 + "a,b,c\n" + body,
        "\r\n" * 50 + "c,b,a\n" + body,
        "\n" * 200,
    ]
    texts += [
        "a,b,c\n" + f"{bom}\n" * 50,
        bom * 2 + "a,b,c\n" + body,
        "a,b,c" + "\n" * 99,
    ]
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())

    def parse_files():
        return csv_files.split_files(
            csv_files.read_csv_texts(spark, str(tmp_path)), "abc"
        )

    whole_file_records = parse_files().collect()
    assert sum(record.refusal is None for record in whole_file_records) == 80
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 50)
    monkeypatch.setattr(csv_files, "LINES_PER_PIECE", 7)
    assert_same_rows(parse_files(), whole_file_records)

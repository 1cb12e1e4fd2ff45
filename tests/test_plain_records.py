"""Tests for the plain CSV record fast path. All file contents, including malformed records, are synthetic."""

from itertools import product

from barwarden.sources import records


def test_comma_split_fast_path_matches_csv_parser(spark, tmp_path, monkeypatch):
    fields = [
        "",
        "1",
        " 1 ",
        "#",
        "\\",
        '"a"',
        '" "',
        '""',
        '"a,b"',
        '"a""b"',
        'a"',
        '"a',
        '"a" ',
        "\t",
        "\0",
        "\u00e9",
    ]
    lines = [
        ",".join(row) for width in (1, 2, 3) for row in product(fields, repeat=width)
    ]
    (tmp_path / "A.csv").write_text("\n".join(["Date,Close", *lines]))

    def read_records():
        parsed = records.parse_records(
            spark.read.text(str(tmp_path)), "csv", ("ticker", "date", "close")
        )
        return (
            parsed.orderBy("place")
            .select("record", "reason", "date", "close")
            .collect()
        )

    fast_path_rows = read_records()
    monkeypatch.setattr(records, "_PLAIN_LINE", "(?!)")
    assert len(fast_path_rows) == len(lines) - 1
    assert fast_path_rows == read_records()

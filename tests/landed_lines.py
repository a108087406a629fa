"""Landed-lines tables for tests."""


def lines_df(spark, lines, file_name="f.jsonl"):
    """A landed-lines table built from the given texts, numbered from 1."""
    return spark.createDataFrame([(file_name, i + 1, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")

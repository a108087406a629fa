from landed_lines import lines_df
from pyspark.sql import functions as F

from tidewire.operators import decode as D


def _by_line(df):
    return {r.line_no: r for r in df.collect()}


def test_envelope_acceptance_and_link_rename(spark):
    lines = ['{"url":"u"}', '[null,{"url":"u"}]', '["T",{"link":"u"}]', '{"link":"a","url":"b"}',
             '{"url":null}', '   ', '']
    got = _by_line(D.decode_events(lines_df(spark, lines), "news_lines"))
    assert set(got) == {1, 2, 3, 4, 5}
    assert [got[i].url for i in (1, 2, 3, 4)] == ["u", "u", "u", "a"]
    assert got[3].envelope_key == "T" and got[2].envelope_key is None
    assert got[5].url is None and '"url":null' in got[5].record
    assert '"link"' not in got[4].record


def test_rejection_reasons(spark):
    lines = ['{bad', '3', '[1,2,3]', '{"a":1}', '[1,{"url":"u"}]', '{"a":1,"a":2}', 'null', '"s"',
             '[null,{"a":1}]', '{"url":"u"} {"url":"v"}', '{"url":"u"}x', '1],[2', ' {"a":1} ']
    got = {r.line_no: r.reason for r in D.rejected_events(lines_df(spark, lines), "news_lines").collect()}
    assert got == {1: "bad_json", 2: "bad_type", 3: "bad_list", 4: "missing_url", 5: "bad_list",
                   6: "bad_json", 7: "bad_type", 8: "bad_type", 9: "missing_url", 10: "bad_json",
                   11: "bad_json", 12: "bad_json", 13: "missing_url"}


def test_repeated_rows_count_once(spark):
    df = lines_df(spark, ['{"url":"u"}', '{"url":"v"}'])
    doubled = df.unionByName(df.where(F.col("line_no") == 1))
    assert D.decode_events(doubled, "news_lines").count() == 2


def test_batch_mode_accepts_any_head(spark):
    lines = ['[1,{"link":"u","id":"7","form_type":"4"}]', '["T",{"id":"8"}]', '{"link":null}', '[1,2]', '{x']
    got = _by_line(D.decode_filing_lines(lines_df(spark, lines)))
    assert set(got) == {1, 2, 3}
    assert got[1].url == "u" and got[1].envelope_key is None and got[1].id == "7"
    assert got[2].envelope_key == "T" and got[2].url is None
    assert got[3].url is None


def test_select_metadata_keeps_present_fields_as_json(spark):
    df = D.decoded_records(lines_df(spark, ['{"url":"u","headline":null,"symbols":["A"],"x":1}']))
    meta = df.select(D.select_metadata(F.col("rec")).alias("m")).first().m
    assert meta == {"url": '"u"', "headline": "null", "symbols": '["A"]'}

from tidewire.llm import packing


def test_equal_rows_are_spread_over_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_PIECES", 200)
    pieces = spark.range(4000).selectExpr("cast(null as long) AS doc_id", "1L AS length")
    blocks = packing.pack_pieces(pieces, 16).selectExpr("sequence_id >> 32 AS block").groupBy("block").count().collect()
    assert len(blocks) == 20 and max(row["count"] for row in blocks) < 300

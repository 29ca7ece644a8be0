"""Test that a search shuffles each supplied embedding once per tile and distinct text. All data is synthetic."""

from __future__ import annotations

from tests.compare import assert_same_rows
from tieout import MatchConfig
from tieout.operators import block_search
from tieout.operators.frames import union_by_name
from tieout.operators.search import PartnerSearch
from tieout.text.model import SuppliedEmbeddings


def test_rows_with_same_text_share_one_embedding(spark, monkeypatch):
    embedding_counts = []
    original_map_tiles = block_search.map_tiles

    def map_tiles_spy(inputs, *args, **kwargs):
        embedding_counts.append(
            union_by_name(*inputs).filter("size(features.embedding) > 0").count()
        )
        return original_map_tiles(inputs, *args, **kwargs)

    monkeypatch.setattr(block_search, "map_tiles", map_tiles_spy)
    residual_df = spark.range(600).selectExpr(
        "1 AS account_id",
        "if(id < 300, 'bank', 'register') AS side",
        "id AS row_id",
        "DATE '2025-01-01' AS txn_date",
        "elt(1 + int(id % 3), 'rent', 'fuel', 'unknown') AS description",
        "CAST(5 AS decimal(18,2)) AS amount",
    )
    vectors = [("rent", [1.0, 0.0]), ("fuel", [0.0, 1.0])]
    model = SuppliedEmbeddings(
        spark.createDataFrame(vectors, "description string, embedding array<float>")
    )
    lags_df = spark.sql("SELECT 1 AS account_id, 0 AS lag_days, 1D AS p_date")
    result_df = (
        PartnerSearch(residual_df, model, MatchConfig())
        .matches(lags_df)
        .select("line_id", "entry_id", "confidence_score")
    )
    assert_same_rows(
        result_df,
        [
            (line_id, 300 + line_id % 3, 1.0)
            for line_id in range(300)
            if line_id % 3 < 2
        ],
    )
    assert embedding_counts == [2]

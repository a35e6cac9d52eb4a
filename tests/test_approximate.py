"""Check that approximate reports stay within their error bounds of the exact results."""

import pytest

from tests.support import QUERIES, query_duckdb, values
from wardstar.definitions import sql_definition


@pytest.fixture(params=["odd", "sf0.1"])
def data(request, odd_data, data_root) -> str:
    return odd_data if request.param == "odd" else str(data_root / request.param)


def test_hospital_counts_are_within_five_percent(spark, data):
    exact_rows = query_duckdb(
        data,
        f"""
        SELECT region, category, year, count(*) AS facts, count(DISTINCT hospital_key) AS hospitals
        FROM ({sql_definition("dated_facts")}) WHERE measure_id IS NOT NULL
        GROUP BY region, category, ROLLUP (year)
        """,
    ).to_pylist()
    actual = {
        row[:3]: row[3:]
        for row in values(QUERIES["approx_hospital_counts"](spark, data))
    }
    assert len(actual) == len(exact_rows)
    for row in exact_rows:
        fact_count, hospital_count = actual[row["region"], row["category"], row["year"]]
        assert fact_count == row["facts"]
        assert hospital_count == pytest.approx(row["hospitals"], rel=0.05, abs=2)


def test_quantiles_are_observed_scores_within_one_percent_rank_error(spark, data):
    exact_rows = query_duckdb(
        data,
        f"""
        SELECT measure_id, year, list(score) AS scores
        FROM fact_encounters JOIN dim_diagnosis USING (diagnosis_key)
        JOIN ({sql_definition("calendar_days")}) USING (date_key)
        WHERE score IS NOT NULL GROUP BY ALL
        """,
    ).to_pylist()
    actual = {
        row[:2]: row[2:]
        for row in values(QUERIES["approx_score_quantiles"](spark, data))
    }
    assert len(actual) == len(exact_rows)
    for row in exact_rows:
        scores = row["scores"]
        count, *quantiles = actual[row["measure_id"], row["year"]]
        assert count == len(scores) and quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            assert value in scores
            assert (
                sum(score < value for score in scores)
                <= (probability + 0.01) * count + 1
            )
            assert (
                sum(score <= value for score in scores)
                >= (probability - 0.01) * count - 1
            )


def test_scorecard_tails_contain_nine_to_eleven_percent(spark, data):
    scorecard = query_duckdb(data, sql_definition("hospital_scorecard")).to_pandas()
    scores = scorecard.set_index("provider_id").composite_score.dropna()
    actual = (
        QUERIES["approx_scorecard_tails"](spark, data)
        .toPandas()
        .set_index("provider_id")
    )
    for side in ("top", "bottom"):
        tail_scores = actual[actual.side == side].composite_score
        ranks = scores.rank(method="min", ascending=side == "bottom") - 1
        assert (
            tail_scores.to_dict()
            == scores[ranks <= ranks[tail_scores.index].max()].to_dict()
        )
        assert ranks[tail_scores.index].max() <= 0.11 * len(scores) + 1
        assert ranks.drop(tail_scores.index).min() > 0.09 * len(scores) - 1

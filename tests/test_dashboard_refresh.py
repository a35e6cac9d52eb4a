"""Test the change summary between two published versions of the dashboard import."""

from tests.support import assert_same_rows, create_star
from wardstar.operators.columns import union_all
from wardstar.plans.loading.dashboard_refresh import (
    _DATASETS,
    _summarize_changes,
    _build_period_bitmasks,
    _read_published_keys,
)
from wardstar.plans.reports.exports import export_dashboard_import

DATE_KEYS = [
    year * 10_000 + month * 100 + 1
    for year in range(2018, 2027)
    for month in range(1, 13)
]


def test_changed_keys_are_counted_exactly_from_period_bitmasks(spark, tmp_path):
    def publish_and_read_keys(version, date_keys, hospitals):
        facts = [{"date_key": date_key, "sample_size": 2} for date_key in date_keys]
        star = create_star(spark, facts, hospitals, [{"category": "Readmission"}])
        export_dashboard_import(star, str(tmp_path / version))
        return {
            name: _read_published_keys(spark, str(tmp_path / version), name)
            for name in _DATASETS
        }

    before = publish_and_read_keys("before", DATE_KEYS[:-7], [{}])
    after = publish_and_read_keys(
        "after", DATE_KEYS[4:], [{}, {"provider_id": "new"}, {"provider_id": "new"}]
    )
    assert (
        _build_period_bitmasks(
            before["vw_encounter_volume"], after["vw_encounter_volume"]
        ).count()
        == 3
    )
    assert_same_rows(
        union_all(
            _summarize_changes(name, before[name], after[name]) for name in _DATASETS
        ),
        [
            ("dim_hospital", 1, 3, 2, 0, None, None),
            ("dim_date", 3287, 3287, 0, 0, None, None),
            ("vw_readmission_rate", 101, 104, 7, 4, 202, 208),
            ("vw_avg_los", 34, 35, 2, 1, 202, 208),
            ("vw_cauti_index", 0, 0, 0, 0, None, None),
            ("vw_encounter_volume", 101, 104, 7, 4, 202, 208),
        ],
    )

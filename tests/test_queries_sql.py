"""Every job with a SQL statement of the same question, compared on the sf0.01 tables."""

import pytest

from sprintlens.functions.stemmer import stem
from sprintlens.plans import capacity, followup, sheets, snapshots, sprints, work_items
from tests.oracle import TABLES, assert_same

import duckdb

CASES = {
    "capacity_kpi_report": (capacity.capacity_kpi_report, capacity.CAPACITY_KPI_REPORT_SQL),
    "capacity_daily_hours": (capacity.capacity_daily_hours, capacity.CAPACITY_DAILY_HOURS_SQL),
    "item_capacity_hours": (capacity.item_capacity_hours, capacity.ITEM_CAPACITY_HOURS_SQL),
    "kpi_closed_form": (capacity.kpi_closed_form_report, capacity.KPI_CLOSED_FORM_SQL),
    "top_categories_by_density": (sheets.top_categories_by_density, sheets.TOP_CATEGORIES_BY_DENSITY_SQL),
    "category_kpi_by_month": (sheets.category_kpi_by_month, sheets.CATEGORY_KPI_BY_MONTH_SQL),
    "sprint_daily_capacity": (sheets.sprint_daily_capacity, sheets.SPRINT_DAILY_CAPACITY_SQL),
    "sprint_effort_totals": (sheets.sprint_effort_totals, sheets.SPRINT_EFFORT_TOTALS_SQL),
    "category_name_variants": (sheets.category_name_variants, sheets.CATEGORY_NAME_VARIANTS_SQL),
    "sprint_feature_digest": (sheets.sprint_feature_digest, sheets.SPRINT_FEATURE_DIGEST_SQL),
    "feature_tags_exploded": (sheets.feature_tags_exploded, sheets.FEATURE_TAGS_EXPLODED_SQL),
    "feature_tag_columns": (sheets.feature_tag_columns, sheets.FEATURE_TAG_COLUMNS_SQL),
    "tag_effort_hours": (sheets.tag_effort_hours, sheets.TAG_EFFORT_HOURS_SQL),
    "work_item_typed": (work_items.work_item_typed, work_items.WORK_ITEM_TYPED_SQL),
    "work_item_quarantine": (work_items.work_item_quarantine, work_items.WORK_ITEM_QUARANTINE_SQL),
    "person_hours_daily": (work_items.person_hours_daily, work_items.PERSON_HOURS_DAILY_SQL),
    "person_hours_reference_join": (work_items.person_hours_reference_join, work_items.PERSON_HOURS_REFERENCE_JOIN_SQL),
    "person_hours_daily_current": (work_items.person_hours_daily_current, work_items.PERSON_HOURS_DAILY_CURRENT_SQL),
    "carryover_items": (work_items.carryover_items, work_items.CARRYOVER_ITEMS_SQL),
    "engagement_date_span": (work_items.engagement_date_span, work_items.ENGAGEMENT_DATE_SPAN_SQL),
    "engagement_monthly_hours": (work_items.engagement_monthly_hours, work_items.ENGAGEMENT_MONTHLY_HOURS_SQL),
    "category_hours_share": (work_items.category_hours_share, work_items.CATEGORY_HOURS_SHARE_SQL),
    "category_daily_load_dense": (work_items.category_daily_load_dense, work_items.CATEGORY_DAILY_LOAD_DENSE_SQL),
    "solution_daily_load": (work_items.solution_daily_load, work_items.SOLUTION_DAILY_LOAD_SQL),
    "solution_hours_rolling_7d": (work_items.solution_hours_rolling_7d, work_items.SOLUTION_HOURS_ROLLING_7D_SQL),
    "late_exports": (work_items.late_exports, work_items.LATE_EXPORTS_SQL),
    "snapshot_version_history": (work_items.snapshot_version_history, work_items.SNAPSHOT_VERSION_HISTORY_SQL),
    "snapshot_latest_upsert": (snapshots.snapshot_latest_upsert, work_items.SNAPSHOT_LATEST_UPSERT_SQL),
    "export_quality_daily": (work_items.export_quality_daily, work_items.EXPORT_QUALITY_DAILY_SQL),
    "sprint_numbers": (sprints.sprint_numbers, sprints.SPRINT_NUMBERS_SQL),
    "sprint_name_mismatches": (sprints.sprint_name_mismatches, sprints.SPRINT_NAME_MISMATCHES_SQL),
    "sprint_overlaps": (sprints.sprint_overlaps, sprints.SPRINT_OVERLAPS_SQL),
    "sprint_person_hours": (sprints.sprint_person_hours, sprints.SPRINT_PERSON_HOURS_SQL),
    "items_outside_sprint": (sprints.items_outside_sprint, sprints.ITEMS_OUTSIDE_SPRINT_SQL),
    "sprint_coverage": (sprints.sprint_coverage, sprints.SPRINT_COVERAGE_SQL),
    "sprint_review_day_load": (sprints.sprint_review_day_load, sprints.SPRINT_REVIEW_DAY_LOAD_SQL),
    "followup_text_load": (followup.followup_text_load, followup.FOLLOWUP_TEXT_LOAD_SQL),
    "followup_class_counts": (followup.followup_class_counts, followup.FOLLOWUP_CLASS_COUNTS_SQL),
    "followup_duplicate_texts": (followup.followup_duplicate_texts, followup.FOLLOWUP_DUPLICATE_TEXTS_SQL),
    "followup_preview": (followup.followup_preview, followup.FOLLOWUP_PREVIEW_SQL),
    "followup_rate_by_category": (followup.followup_rate_by_category, followup.FOLLOWUP_RATE_BY_CATEGORY_SQL),
    "followup_cloud_weights": (followup.followup_cloud_weights, followup.FOLLOWUP_CLOUD_WEIGHTS_SQL),
    "followup_text_prepare": (followup.followup_text_prepare, followup.FOLLOWUP_TEXT_PREPARE_SQL),
    "top_terms": (followup.top_terms, followup.TOP_TERMS_SQL),
    "followup_vocabulary": (followup.followup_vocabulary, followup.FOLLOWUP_VOCABULARY_SQL),
    "followup_count_vectors": (followup.followup_count_vectors, followup.FOLLOWUP_COUNT_VECTORS_SQL),
    "followup_tfidf_vectors": (followup.followup_tfidf_vectors, followup.FOLLOWUP_TFIDF_VECTORS_SQL),
    "followup_bigram_vocabulary": (followup.followup_bigram_vocabulary, followup.FOLLOWUP_BIGRAM_VOCABULARY_SQL),
    "stem_document_frequency": (followup.stem_document_frequency, followup.STEM_DOCUMENT_FREQUENCY_SQL),
    "corpus_stem_map": (followup.corpus_stem_map, followup.CORPUS_STEM_MAP_SQL),
    "followup_text_profile": (followup.followup_text_profile, followup.FOLLOWUP_TEXT_PROFILE_SQL),
}


def duck_with_stemmer(folder: str, sql: str):
    con = duckdb.connect()
    con.create_function("porter2", stem, ["VARCHAR"], "VARCHAR")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001).collect(), duck_with_stemmer(sf001, sql))


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_rows(spark, data_dir, name):
    folder = str(data_dir / "odd")
    job, sql = CASES[name]
    assert_same(job(spark, folder).collect(), duck_with_stemmer(folder, sql))

"""Each query against SQL stating what it returns, run by DuckDB over the same sheet tables."""

import pytest

from sheetsmith.plans import analytics, analytics_sql, checks, etl, loads, merge, steps, steps_sql, film_sql, profile_sql, profiles, quality_sql
from tests.compare import assert_same

ORACLES = [
    (profiles.duplicate_count_job, profile_sql.DUPLICATE_ROWS_PER_SHEET_SQL),
    (profiles.distinct_segments, profile_sql.DISTINCT_SEGMENTS_SQL),
    (profiles.rental_preview, profile_sql.RENTAL_PREVIEW_SQL),
    (checks.check_email_strict, profile_sql.EMAIL_STRICT_STAGES_SQL),
    (checks.check_raw_ids, profile_sql.RAW_ID_DIGIT_CHECKS_SQL),
    (profiles.film_histogram, film_sql.FILM_HISTOGRAM_SQL),
    (profiles.film_box_stats, film_sql.FILM_BOX_STATS_SQL),
    (profiles.film_outliers, film_sql.FILM_OUTLIERS_SQL),
    (profiles.film_correlations, film_sql.FILM_CORRELATIONS_SQL),
    (profiles.votes_by_rating, film_sql.VOTES_BY_RATING_SQL),
    (profiles.film_measures, film_sql.FILM_MEASURES_SQL),
    (analytics.conflicting_film_ids_job, film_sql.CONFLICTING_FILM_IDS_SQL),
    (checks.validate_tables_job, quality_sql.VALIDATION_SUITE_SQL),
    (profiles.typed_rental_dates, quality_sql.TYPED_RENTAL_DATES_SQL),
    (profiles.customer_repairs, quality_sql.CUSTOMER_REPAIRS_SQL),
    (checks.check_names_stages, quality_sql.NAME_STAGES_SQL),
    (checks.recover_surname_job, quality_sql.RECOVERED_NAMES_SQL),
    (checks.check_full_name, quality_sql.FULL_NAME_CHECK_SQL),
    (checks.violating_customers, quality_sql.VIOLATING_CUSTOMERS_SQL),
    (profiles.customers_padded_nulls, quality_sql.CUSTOMER_PADDED_NULLS_SQL),
    (profiles.films_null_containing, quality_sql.FILM_NULL_CONTAINING_SQL),
    (analytics.orphan_references_job, analytics_sql.ORPHAN_REFERENCES_SQL),
    (profiles.null_counts_job, profile_sql.MISSING_PER_COLUMN_SQL),
    (profiles.table_info_job, profile_sql.COLUMN_INFO_SQL),
    (profiles.sheet_overview_job, profile_sql.SHEET_OVERVIEW_SQL),
    (profiles.film_word_frequencies, profile_sql.FILM_WORDS_SQL),
    (steps.trimmed_headers, steps_sql.TRIMMED_HEADERS_SQL),
    (steps.film_without_dead_column, steps_sql.FILM_WITHOUT_DEAD_COLUMN_SQL),
    (steps.film_null_sentinels, steps_sql.FILM_NULL_SENTINELS_SQL),
    (steps.rental_null_tokens, steps_sql.RENTAL_NULL_TOKENS_SQL),
    (steps.film_numeric_text, steps_sql.FILM_NUMERIC_TEXT_SQL),
    (steps.digit_only_ids, steps_sql.DIGIT_ONLY_IDS_SQL),
    (steps.repaired_emails, steps_sql.REPAIRED_EMAILS_SQL),
    (steps.repaired_first_names, steps_sql.REPAIRED_FIRST_NAMES_SQL),
    (steps.repaired_last_names, steps_sql.REPAIRED_LAST_NAMES_SQL),
    (steps.customer_dates, steps_sql.CUSTOMER_DATES_SQL),
    (steps.distinct_film_rows, steps_sql.DISTINCT_FILM_ROWS_SQL),
    (steps.cleaned_digit_checks, steps_sql.CLEANED_DIGIT_CHECKS_SQL),
    (steps.cleaned_timestamp_checks, steps_sql.CLEANED_TIMESTAMP_CHECKS_SQL),
    (steps.cleaned_email_check, steps_sql.CLEANED_EMAIL_CHECK_SQL),
    (steps.cleaned_name_checks, steps_sql.CLEANED_NAME_CHECKS_SQL),
    (analytics.top_rented_films_job, analytics_sql.TOP_RENTED_FILMS_SQL),
    (analytics.length_popularity_job, analytics_sql.LENGTH_POPULARITY_SQL),
    (merge.upsert_rentals, analytics_sql.CURRENT_RENTALS_SQL),
    (merge.upsert_customers, analytics_sql.CURRENT_CUSTOMERS_SQL),
    (etl.run_etl_job, quality_sql.ETL_REPORT_SQL),
    (etl.check_output_job, quality_sql.OUTPUT_CHECKS_SQL),
    (checks.quarantine_job, quality_sql.QUARANTINE_SPLIT_SQL),
    (loads.incremental_load_job, quality_sql.LOADED_ROWS_SQL),
    (profiles.rental_dates_any, quality_sql.RENTAL_DATES_ANY_SQL),
    (checks.check_dates_any, quality_sql.DATES_ANY_CHECK_SQL),
    (analytics.segment_behaviour_job, analytics_sql.SEGMENT_BEHAVIOUR_SQL),
    (analytics.store_inventory_sales_job, analytics_sql.STORE_SALES_SQL),
    (analytics.customer_lifetime_job, analytics_sql.CUSTOMER_LIFETIME_SQL),
    (analytics.store_monthly_revenue_job, analytics_sql.STORE_MONTHLY_REVENUE_SQL),
    (analytics.overdue_returns_job, analytics_sql.OVERDUE_RETURNS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, job, sql, scale):
    from tests.conftest import data_root
    folder = f"{data_root()}/{scale}"
    assert_same(job(spark, folder), folder, sql, rel_tol=1e-7)

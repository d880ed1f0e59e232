"""Reference SQL for the named queries, for DuckDB over the landed tables
registered as views under their own names.

Each constant states in plain SQL what one query returns; the tests run it in
DuckDB and compare the Spark result with it. The campaign table is spelled
out as common table expressions, step by step as the preparation job runs.
"""

from __future__ import annotations

# The preparation job, as CTEs: union, left join with rounding, distinct,
# recode. ``joined`` and ``distinct_rows`` are the stages other checks read.
CAMPAIGN_CTES = """
details AS (
  SELECT customer, last_purchase, previous_spend, mens, womens, customer_location, newbie, channel, campaign,
         CAST(dm_campaign AS VARCHAR) AS dm_campaign
  FROM campaign_details_web
  UNION ALL
  SELECT customer, last_purchase, previous_spend, mens, womens, customer_location, newbie, channel, campaign,
         CAST(dm_campaign AS VARCHAR) AS dm_campaign
  FROM campaign_details_app
),
joined AS (
  SELECT d.customer, d.last_purchase, CAST(d.previous_spend AS DECIMAL(10,0)) AS previous_spend,
         d.mens, d.womens, d.customer_location, d.newbie, d.channel, d.campaign, d.dm_campaign,
         r.conversion, CAST(r.spend AS DECIMAL(10,0)) AS spend
  FROM details d LEFT JOIN campaign_results r ON d.customer = r.customer_id
),
distinct_rows AS (SELECT DISTINCT * FROM joined),
campaigns AS (
  SELECT customer, last_purchase, previous_spend, mens, womens,
         CASE WHEN customer_location = 'Suburbs' THEN 'Suburban' ELSE customer_location END AS customer_location,
         newbie, channel, campaign, conversion, spend
  FROM distinct_rows
)"""

WITH_CAMPAIGNS = "WITH " + CAMPAIGN_CTES


def mean_4(value: str, condition: str = "TRUE") -> str:
    """Exact mean of a whole-unit decimal over rows meeting ``condition``, as
    decimal(14,4) rounded half away from zero (integer arithmetic)."""
    s = f"CAST(sum({value}) FILTER (WHERE {condition}) AS HUGEINT)"
    n = f"count({value}) FILTER (WHERE {condition})"
    return (f"CASE WHEN {n} > 0 THEN CAST(CAST(sign({s}) * ((abs({s}) * 20000 + {n}) // (2 * {n})) "
            f"AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(14,4)) END")


def spend_by_sql(*dims: str) -> str:
    keys = ", ".join(dims)
    return (f"{WITH_CAMPAIGNS}\nSELECT {keys}, CAST(sum(spend) AS DECIMAL(20,0)) AS spend\n"
            f"FROM campaigns GROUP BY {keys} ORDER BY spend ASC NULLS FIRST")


PREPARE_CAMPAIGNS_SQL = f"{WITH_CAMPAIGNS}\nSELECT * FROM campaigns"

CAMPAIGN_TABLE_COUNT_SQL = f"{WITH_CAMPAIGNS}\nSELECT count(*) AS row_count FROM campaigns"

CAMPAIGN_REPORT_SQL = f"""{WITH_CAMPAIGNS}
SELECT campaign, {mean_4('spend')} AS average_spend
FROM campaigns WHERE conversion = 1 GROUP BY campaign"""

REPORT_CSV_ROUND_TRIP_SQL = f"""{WITH_CAMPAIGNS},
report AS (
  SELECT campaign, {mean_4('spend')} AS average_spend
  FROM campaigns WHERE conversion = 1 GROUP BY campaign
)
SELECT CAST(campaign AS VARCHAR) AS _c0, CAST(average_spend AS VARCHAR) AS _c1 FROM report"""

SPEND_BY_CHANNEL_SQL = spend_by_sql("channel")
SPEND_BY_CAMPAIGN_SQL = spend_by_sql("campaign")
SPEND_BY_LOCATION_SQL = spend_by_sql("customer_location")
SPEND_BY_CHANNEL_AND_CAMPAIGN_SQL = spend_by_sql("channel", "campaign")
SPEND_BY_PREVIOUS_SPEND_SQL = spend_by_sql("previous_spend")

CAMPAIGN_SCORECARD_SQL = f"""{WITH_CAMPAIGNS}
SELECT campaign,
       count(*) AS row_count,
       count(conversion) AS labelled,
       count(*) FILTER (WHERE conversion = 1) AS conversions,
       CASE WHEN count(conversion) > 0
            THEN CAST(count(*) FILTER (WHERE conversion = 1) AS DOUBLE) / count(conversion) END AS conversion_rate,
       CAST(sum(spend) AS DECIMAL(20,0)) AS total_spend,
       {mean_4('spend', 'conversion = 1')} AS average_spend
FROM campaigns GROUP BY campaign"""

DISCOUNT_SLICES_SQL = f"""{WITH_CAMPAIGNS},
slices AS (
  SELECT customer_location, newbie,
         CAST(count(*) FILTER (WHERE campaign < 15 AND conversion = 1) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE campaign < 15 AND conversion IS NOT NULL), 0) AS low_rate,
         CAST(count(*) FILTER (WHERE campaign >= 15 AND conversion = 1) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE campaign >= 15 AND conversion IS NOT NULL), 0) AS high_rate,
         avg(CAST(spend AS DOUBLE)) FILTER (WHERE campaign < 15 AND conversion = 1) AS low_spend_per_conversion,
         avg(CAST(spend AS DOUBLE)) FILTER (WHERE campaign >= 15 AND conversion = 1) AS high_spend_per_conversion
  FROM campaigns GROUP BY customer_location, newbie
)
SELECT *, low_rate > high_rate AS lower_wins_rate,
       low_spend_per_conversion > high_spend_per_conversion AS lower_wins_spend
FROM slices"""

DETAILS_COLUMNS = ["customer", "last_purchase", "previous_spend", "mens", "womens",
                   "customer_location", "newbie", "channel", "campaign", "dm_campaign"]

DETAILS_PREVIEW_SQL = f"""WITH {CAMPAIGN_CTES}
SELECT * FROM details
ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in DETAILS_COLUMNS)}
LIMIT 1000"""

CATEGORY_VALUE_COUNTS_SQL = f"""WITH {CAMPAIGN_CTES},
long_form AS (
  SELECT 'customer_location' AS column_name, customer_location AS value FROM details
  UNION ALL SELECT 'channel', channel FROM details
  UNION ALL SELECT 'last_purchase', last_purchase FROM details
  UNION ALL SELECT 'dm_campaign', dm_campaign FROM details
)
SELECT column_name, value, count(*) AS row_count,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM details) AS share
FROM long_form GROUP BY column_name, value"""

UNION_RECONCILIATION_SQL = f"""WITH {CAMPAIGN_CTES}
SELECT (SELECT count(*) FROM campaign_details_web) AS web_rows,
       (SELECT count(*) FROM campaign_details_app) AS app_rows,
       (SELECT count(*) FROM details) AS union_rows,
       (SELECT count(*) FROM details)
         = (SELECT count(*) FROM campaign_details_web) + (SELECT count(*) FROM campaign_details_app) AS balanced"""

JOIN_COVERAGE_SQL = f"""WITH {CAMPAIGN_CTES},
result_keys AS (SELECT customer_id, count(*) AS n FROM campaign_results GROUP BY customer_id),
detail_keys AS (SELECT DISTINCT customer FROM details)
SELECT (SELECT count(*) FROM details) AS detail_rows,
       (SELECT count(*) FROM details d WHERE d.customer IN (SELECT customer_id FROM result_keys)) AS matched_rows,
       (SELECT count(*) FROM details d WHERE d.customer NOT IN (SELECT customer_id FROM result_keys)
                                          OR d.customer IS NULL) AS unmatched_rows,
       (SELECT count(*) FROM details d LEFT JOIN campaign_results r ON d.customer = r.customer_id) AS joined_rows,
       (SELECT count(*) FROM campaign_results r
         WHERE r.customer_id NOT IN (SELECT customer FROM detail_keys WHERE customer IS NOT NULL)
            OR r.customer_id IS NULL) AS orphan_result_rows,
       (SELECT count(*) FROM result_keys WHERE n > 1) AS repeated_result_customers"""

RESULTS_WITHOUT_DETAILS_SQL = f"""WITH {CAMPAIGN_CTES}
SELECT customer_id, count(*) AS result_rows, count(*) FILTER (WHERE conversion = 1) AS conversions
FROM campaign_results r
WHERE NOT EXISTS (SELECT 1 FROM details d WHERE d.customer = r.customer_id)
GROUP BY customer_id"""

REPEATED_RESULT_KEYS_SQL = f"""WITH {CAMPAIGN_CTES},
outcomes AS (SELECT DISTINCT customer_id, conversion, spend FROM campaign_results),
per_customer AS (
  SELECT customer_id, count(*) AS result_rows FROM campaign_results GROUP BY customer_id HAVING count(*) > 1
)
SELECT p.customer_id, p.result_rows,
       (SELECT count(*) FROM outcomes o WHERE o.customer_id = p.customer_id) AS distinct_outcomes,
       (SELECT count(*) FROM details d WHERE d.customer = p.customer_id) AS detail_rows
FROM per_customer p"""


def _null_profile_part(table: str, columns: list[str], source: str | None = None) -> str:
    source = source or table
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows, count(*) AS total_rows, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share "
        f"FROM {source}" for c in columns)


RESULTS_COLUMNS = ["customer_id", "conversion", "spend"]
FEED_TABLE_COLUMNS = ["customer", "last_purchase", "previous_spend", "mens", "womens", "customer_location",
                      "newbie", "channel", "campaign", "conversion", "spend", "source_file", "landed_at"]
JOINED_COLUMNS = DETAILS_COLUMNS + ["conversion", "spend"]

NULL_PROFILE_SQL = f"""WITH {CAMPAIGN_CTES}
{_null_profile_part('campaign_details_web', DETAILS_COLUMNS)}
UNION ALL
{_null_profile_part('campaign_details_app', DETAILS_COLUMNS)}
UNION ALL
{_null_profile_part('campaign_results', RESULTS_COLUMNS)}
UNION ALL
{_null_profile_part('campaign_feed', FEED_TABLE_COLUMNS)}
UNION ALL
{_null_profile_part('campaigns_distinct', JOINED_COLUMNS, 'distinct_rows')}"""

FEED_CAMPAIGN_COLUMNS = FEED_TABLE_COLUMNS[:11]


def _duplicates_part(table: str, source: str, columns: str = "*") -> str:
    return (f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {source}) AS total_rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {source})) AS distinct_rows, "
            f"(SELECT count(*) FROM {source}) - (SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {source})) "
            f"AS repeated_rows")


DUPLICATE_COUNT_SQL = f"""WITH {CAMPAIGN_CTES}
{_duplicates_part('campaign_details_web', 'campaign_details_web')}
UNION ALL {_duplicates_part('campaign_details_app', 'campaign_details_app')}
UNION ALL {_duplicates_part('campaign_results', 'campaign_results')}
UNION ALL {_duplicates_part('campaign_feed', 'campaign_feed', ', '.join(FEED_CAMPAIGN_COLUMNS))}
UNION ALL {_duplicates_part('campaigns_joined', 'joined')}"""

KEYED_SPLIT_SQL = f"""{WITH_CAMPAIGNS}
SELECT *, CASE WHEN (CAST(customer AS BIGINT) * 48271) % 2147483647 % 100 < 70
               THEN 'train' ELSE 'validation' END AS side
FROM campaigns WHERE conversion IS NOT NULL"""

PREVIOUS_SPEND_QUANTILES_SQL = f"""{WITH_CAMPAIGNS},
rows AS (SELECT previous_spend FROM campaigns WHERE conversion IS NOT NULL AND previous_spend IS NOT NULL),
ranked AS (SELECT previous_spend, row_number() OVER (ORDER BY previous_spend) AS k FROM rows),
splits AS (SELECT i AS split_index FROM range(1, 5) t(i))
SELECT CAST(s.split_index AS INTEGER) AS split_index, s.split_index * 0.2 AS quantile,
       r.previous_spend AS value
FROM splits s JOIN ranked r
  ON r.k = (s.split_index * (SELECT count(*) FROM rows) + 4) // 5"""

SCORE_AUC_SQL = f"""{WITH_CAMPAIGNS},
rows AS (SELECT conversion, previous_spend FROM campaigns
         WHERE conversion IS NOT NULL AND previous_spend IS NOT NULL),
per_score AS (
  SELECT previous_spend AS s, count(*) FILTER (WHERE conversion = 1) AS pos,
         count(*) FILTER (WHERE conversion = 0) AS neg
  FROM rows GROUP BY previous_spend
),
scanned AS (
  SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
         AS neg_below
  FROM per_score
),
totals AS (
  SELECT (SELECT count(*) FROM rows WHERE conversion = 1) AS positives,
         (SELECT count(*) FROM rows WHERE conversion = 0) AS negatives
)
SELECT CASE WHEN positives > 0 AND negatives > 0 THEN
         (SELECT sum(CAST(pos AS DOUBLE) * (CAST(neg_below AS DOUBLE) + 0.5 * neg)) FROM scanned)
         / (CAST(positives AS DOUBLE) * negatives) END AS auc,
       positives, negatives
FROM totals"""

MODEL_CATEGORIES = ["mens", "womens", "customer_location", "newbie", "channel", "campaign"]

CATEGORY_INDEXES_SQL = f"""{WITH_CAMPAIGNS},
rows AS (SELECT * FROM campaigns WHERE conversion IS NOT NULL),
long_form AS (
  {' UNION ALL '.join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM rows"
                      for c in MODEL_CATEGORIES)}
),
counts AS (SELECT column_name, value, count(*) AS row_count FROM long_form GROUP BY column_name, value),
coded AS (
  SELECT column_name, value, row_count,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value ASC) - 1 AS DOUBLE) AS code
  FROM counts WHERE value IS NOT NULL
),
columns AS (SELECT DISTINCT column_name FROM long_form)
SELECT column_name, value, row_count, code FROM coded
UNION ALL
SELECT c.column_name, NULL AS value,
       (SELECT count(*) FROM long_form l WHERE l.column_name = c.column_name AND l.value IS NULL) AS row_count,
       CAST((SELECT count(*) FROM coded k WHERE k.column_name = c.column_name) AS DOUBLE) AS code
FROM columns c"""

RUN_SETTINGS_CTE = """settings AS (
  SELECT *,
         TRY_CAST(list_filter(params, lambda e: e.key = 'numTrees')[1].value AS INTEGER) AS num_trees,
         TRY_CAST(list_filter(params, lambda e: e.key = 'maxDepth')[1].value AS INTEGER) AS max_depth,
         TRY_CAST(list_filter(params, lambda e: e.key = 'maxBins')[1].value AS INTEGER) AS max_bins,
         list_filter(metrics, lambda e: e.key = 'auc')[1].value AS auc
  FROM experiment_runs
)"""

RANK_MODEL_RUNS_SQL = f"""WITH {RUN_SETTINGS_CTE}
SELECT run_id, logged_at, num_trees, max_depth, max_bins, auc,
       CAST(rank() OVER (ORDER BY auc DESC) AS INTEGER) AS auc_rank
FROM settings
WHERE experiment = '/Shared/marketing/conversion' AND status = 'FINISHED' AND auc IS NOT NULL
ORDER BY auc DESC, logged_at DESC"""

BEST_RUN_BY_PARAMS_SQL = f"""WITH {RUN_SETTINGS_CTE},
scored AS (SELECT * FROM settings WHERE status = 'FINISHED' AND auc IS NOT NULL),
best AS (
  SELECT num_trees, max_depth, max_bins, run_id,
         row_number() OVER (PARTITION BY num_trees, max_depth, max_bins ORDER BY auc DESC, logged_at DESC) AS r
  FROM scored
),
grouped AS (
  SELECT num_trees, max_depth, max_bins, count(*) AS runs,
         count(*) FILTER (WHERE status = 'FINISHED' AND auc IS NOT NULL) AS scored_runs,
         max(auc) FILTER (WHERE status = 'FINISHED' AND auc IS NOT NULL) AS best_auc,
         avg(auc) FILTER (WHERE status = 'FINISHED' AND auc IS NOT NULL) AS mean_auc
  FROM settings GROUP BY num_trees, max_depth, max_bins
)
SELECT g.*, b.run_id AS best_run_id
FROM grouped g LEFT JOIN best b
  ON b.r = 1 AND g.num_trees IS NOT DISTINCT FROM b.num_trees AND g.max_depth IS NOT DISTINCT FROM b.max_depth
     AND g.max_bins IS NOT DISTINCT FROM b.max_bins"""

FEED_FILE_SUMMARY_SQL = """WITH files AS (
  SELECT source_file, min(landed_at) AS landed_at, count(*) AS row_count,
         count(*) FILTER (WHERE conversion = 1) AS conversions
  FROM campaign_feed GROUP BY source_file
)
SELECT f.source_file, f.landed_at, f.row_count, f.conversions,
       EXISTS (SELECT 1 FROM files g WHERE g.source_file > f.source_file AND g.landed_at < f.landed_at) AS late,
       f.source_file LIKE '%-resent.csv' AS resent
FROM files f"""

FEED_LANDING_GAPS_SQL = """WITH files AS (
  SELECT source_file, min(landed_at) AS landed_at FROM campaign_feed GROUP BY source_file
)
SELECT source_file, landed_at, lag(source_file) OVER (ORDER BY source_file) AS previous_file,
       (epoch_us(landed_at) - epoch_us(lag(landed_at) OVER (ORDER BY source_file))) / 1000000.0 AS gap_seconds
FROM files"""

# Query name -> reference SQL.
def _usual_spelling(column: str, key: str) -> str:
    return f"""{column}_usual AS (
  SELECT DISTINCT {column} AS stray, first_value({column}) OVER (PARTITION BY {key} ORDER BY n DESC, {column}) AS usual
  FROM (SELECT {column}, count(*) AS n FROM campaigns WHERE {column} IS NOT NULL GROUP BY {column})
)"""


def _plain(column: str) -> str:
    return f"lower(regexp_replace({column}, '^[\\s\\v\\p{{Z}}\\x85]+|[\\s\\v\\p{{Z}}\\x85]+$', '', 'g'))"


HARMONIZE_CAMPAIGN_TABLE_SQL = f"""{WITH_CAMPAIGNS},
{_usual_spelling('customer_location', f"replace({_plain('customer_location')}, 'suburbs', 'suburban')")},
{_usual_spelling('channel', _plain('channel'))}
SELECT DISTINCT customer, last_purchase, previous_spend, mens, womens, l.usual AS customer_location, newbie,
       c.usual AS channel, campaign, conversion, spend
FROM campaigns LEFT JOIN customer_location_usual l ON customer_location = l.stray
LEFT JOIN channel_usual c ON channel = c.stray"""

ATTRIBUTED_SPEND_SQL = f"""{WITH_CAMPAIGNS},
records AS (
  SELECT customer, channel, campaign, count(*) OVER (PARTITION BY customer) AS n
  FROM (SELECT DISTINCT * REPLACE (CAST(previous_spend AS DECIMAL(10,0)) AS previous_spend) FROM details)
),
bought AS (
  SELECT customer_id, CAST(count(*) FILTER (WHERE conversion = 1) AS DOUBLE) AS conversions,
         CAST(coalesce(sum(spend), 0) AS DOUBLE) AS spend
  FROM (SELECT DISTINCT customer_id, conversion, CAST(spend AS DECIMAL(10,0)) AS spend FROM campaign_results) GROUP BY customer_id
),
joined_totals AS (SELECT channel, campaign, CAST(sum(spend) AS DECIMAL(20,0)) AS joined_spend FROM campaigns GROUP BY ALL),
split AS (
  SELECT channel, campaign, count(*) AS records, coalesce(sum(conversions / n), 0) AS conversions, coalesce(sum(spend / n), 0) AS spend
  FROM records LEFT JOIN bought ON customer = customer_id GROUP BY channel, campaign
)
SELECT true AS targeted, s.*, joined_spend
FROM split s LEFT JOIN joined_totals j ON s.channel IS NOT DISTINCT FROM j.channel AND s.campaign IS NOT DISTINCT FROM j.campaign
UNION ALL
SELECT false, NULL, NULL, 0, coalesce(sum(conversions), 0), coalesce(sum(spend), 0), NULL
FROM bought WHERE customer_id NOT IN (SELECT customer FROM records)"""

PREVIOUS_CONTACT_SQL = """WITH contacts AS (
  SELECT customer, landed_at, max(campaign) AS campaign FROM campaign_feed GROUP BY customer, landed_at
),
earlier AS (
  SELECT customer, landed_at, lag(landed_at) OVER w AS previous_landed_at, lag(campaign) OVER w AS previous_campaign
  FROM contacts WINDOW w AS (PARTITION BY customer ORDER BY landed_at)
)
SELECT f.*, previous_landed_at, previous_campaign FROM campaign_feed f JOIN earlier USING (customer, landed_at)"""


def _category_drift_sql(column: str) -> str:
    return f"""SELECT landing_date, '{column}' AS column_name, sum(abs(coalesce(p.share, 0) - coalesce(l.share, 0))) / 2 AS drift,
       CAST(coalesce(sum(l.n) FILTER (WHERE p.share IS NULL AND v.value IS NOT NULL), 0) AS BIGINT) AS unseen_rows
FROM (SELECT DISTINCT landing_date FROM live) CROSS JOIN
     (SELECT {column} AS value FROM past UNION SELECT {column} FROM live) v
LEFT JOIN (SELECT {column} AS value, count(*) / sum(count(*)) OVER () AS share FROM past GROUP BY 1) p
  ON p.value IS NOT DISTINCT FROM v.value
LEFT JOIN (SELECT landing_date AS d, {column} AS value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY landing_date) AS share
           FROM live GROUP BY 1, 2) l ON l.d = landing_date AND l.value IS NOT DISTINCT FROM v.value
GROUP BY landing_date"""


FEED_DRIFT_SQL = f"""{WITH_CAMPAIGNS},
past AS (SELECT * FROM campaigns WHERE conversion IS NOT NULL),
live AS (
  SELECT * REPLACE (CAST(previous_spend AS DECIMAL(10,0)) AS previous_spend,
                    CASE WHEN customer_location = 'Suburbs' THEN 'Suburban' ELSE customer_location END AS customer_location),
         CAST(landed_at AS DATE) AS landing_date
  FROM campaign_feed WHERE conversion IS NOT NULL
),
amounts AS (SELECT previous_spend AS x FROM past UNION SELECT previous_spend FROM live),
past_below AS (
  SELECT x, sum(n) OVER (ORDER BY x) / sum(n) OVER () AS share
  FROM (SELECT x, count(previous_spend) AS n FROM amounts LEFT JOIN past ON previous_spend = x WHERE x IS NOT NULL GROUP BY x)
),
live_below AS (
  SELECT landing_date, x, sum(n) OVER (PARTITION BY landing_date ORDER BY x) / sum(n) OVER (PARTITION BY landing_date) AS share
  FROM (SELECT d.landing_date, x, count(previous_spend) AS n
        FROM (SELECT DISTINCT landing_date FROM live) d CROSS JOIN amounts
        LEFT JOIN live l ON l.landing_date = d.landing_date AND previous_spend = x WHERE x IS NOT NULL GROUP BY ALL)
),
found AS (
  SELECT landing_date, 'previous_spend' AS column_name, max(abs(p.share - l.share)) AS drift,
         (SELECT count(*) FROM live v WHERE v.landing_date = l.landing_date AND previous_spend IS NOT NULL
            AND previous_spend NOT IN (SELECT previous_spend FROM past WHERE previous_spend IS NOT NULL)) AS unseen_rows
  FROM past_below p JOIN live_below l USING (x) GROUP BY landing_date
  UNION ALL {' UNION ALL '.join(_category_drift_sql(c) for c in (
      'mens', 'womens', 'customer_location', 'newbie', 'channel', 'campaign', 'conversion'))}
)
SELECT landing_date, column_name, live_rows, drift, unseen_rows
FROM found JOIN (SELECT landing_date, count(*) AS live_rows FROM live GROUP BY 1) USING (landing_date)"""

OVERDUE_FEED_FILES_SQL = """WITH files AS (
  SELECT source_file[6:8] AS part, CAST(source_file[10:14] AS INT) AS number, min(landed_at) AS landed_at
  FROM campaign_feed WHERE regexp_full_match(source_file, 'part-[0-9]{3}-[0-9]{5}(-resent)?\\.csv') GROUP BY ALL
),
numbers AS (SELECT part, unnest(range(max(number))) AS number FROM files GROUP BY part),
due AS (
  SELECT n.part, n.number, (SELECT min(landed_at) FROM files f WHERE f.part = n.part AND f.number > n.number) AS due_at
  FROM numbers n
)
SELECT format('part-{}-{:05d}.csv', part, number) AS file_name, due_at, due_at + INTERVAL 1 HOUR AS alarm_at, landed_at
FROM due LEFT JOIN files USING (part, number)
WHERE (landed_at IS NULL OR landed_at > due_at + INTERVAL 1 HOUR)
  AND (SELECT max(landed_at) FROM campaign_feed) >= due_at + INTERVAL 1 HOUR"""

DAILY_REPORT_HISTORY_SQL = f"""WITH kept AS (
  SELECT campaign, conversion, spend, CAST(min(landed_at) AS DATE) AS day
  FROM (SELECT * REPLACE (CAST(previous_spend AS DECIMAL(10,0)) AS previous_spend, CAST(spend AS DECIMAL(10,0)) AS spend)
        FROM campaign_feed)
  GROUP BY customer, last_purchase, previous_spend, mens, womens, customer_location, newbie, channel, campaign, conversion, spend
),
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(landed_at AS DATE)), max(CAST(landed_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS report_date
  FROM campaign_feed
)
SELECT report_date, campaign, count(*) FILTER (WHERE day = report_date) AS new_conversions, count(*) AS conversions,
       {mean_4('spend')} AS average_spend
FROM days JOIN kept ON day <= report_date WHERE conversion = 1 GROUP BY report_date, campaign"""

REFERENCE_SQL = {
    "overdue_feed_files": OVERDUE_FEED_FILES_SQL,
    "attributed_spend": ATTRIBUTED_SPEND_SQL,
    "feed_drift": FEED_DRIFT_SQL,
    "previous_contact": PREVIOUS_CONTACT_SQL,
    "prepare_campaigns": PREPARE_CAMPAIGNS_SQL,
    "campaign_table_count": CAMPAIGN_TABLE_COUNT_SQL,
    "campaign_report_job": CAMPAIGN_REPORT_SQL,
    "report_csv_round_trip": REPORT_CSV_ROUND_TRIP_SQL,
    "spend_by_channel": SPEND_BY_CHANNEL_SQL,
    "spend_by_campaign": SPEND_BY_CAMPAIGN_SQL,
    "spend_by_location": SPEND_BY_LOCATION_SQL,
    "spend_by_channel_and_campaign": SPEND_BY_CHANNEL_AND_CAMPAIGN_SQL,
    "spend_by_previous_spend": SPEND_BY_PREVIOUS_SPEND_SQL,
    "campaign_scorecard": CAMPAIGN_SCORECARD_SQL,
    "discount_slices": DISCOUNT_SLICES_SQL,
    "details_preview": DETAILS_PREVIEW_SQL,
    "category_value_counts": CATEGORY_VALUE_COUNTS_SQL,
    "union_reconciliation": UNION_RECONCILIATION_SQL,
    "join_coverage": JOIN_COVERAGE_SQL,
    "results_without_details": RESULTS_WITHOUT_DETAILS_SQL,
    "repeated_result_keys": REPEATED_RESULT_KEYS_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "duplicate_count": DUPLICATE_COUNT_SQL,
    "keyed_train_validation_split": KEYED_SPLIT_SQL,
    "previous_spend_quantiles": PREVIOUS_SPEND_QUANTILES_SQL,
    "score_auc": SCORE_AUC_SQL,
    "category_indexes": CATEGORY_INDEXES_SQL,
    "rank_model_runs": RANK_MODEL_RUNS_SQL,
    "best_run_by_params": BEST_RUN_BY_PARAMS_SQL,
    "feed_file_summary": FEED_FILE_SUMMARY_SQL,
    "feed_landing_gaps": FEED_LANDING_GAPS_SQL,
    "stream_feed_landing_gaps": FEED_LANDING_GAPS_SQL,
    "harmonize_campaign_table": HARMONIZE_CAMPAIGN_TABLE_SQL,
}

"""The full build written as one DuckDB SQL statement chain.

These common table expressions restate, in plain SQL over the tables
`job_filings` and `job_status_codes`, what the DataFrame operators
compute: staged rows, enriched rows, the latest version per filing, the
dimensions, the fact and the reporting table. Reports state their own SQL
on top of them. They serve as an independent statement of the rules to
test the Spark plans against.
"""

from __future__ import annotations

from permitflow.functions.keys import COORDINATES, JOB_TYPE_COLUMNS, LOCATION_COLUMNS
from permitflow.functions.rules import COST_TIERS, JOB_TYPE_DESCRIPTIONS, OTHER_JOB_TYPE
from permitflow.session import PERIOD_AS_OF, PERIOD_RUN_TS
from permitflow.sources.schemas import ENRICHED_COLUMNS, STAGED_COLUMNS

RUN_TS_SQL = f"TIMESTAMP '{PERIOD_RUN_TS}'"
CALENDAR_END_SQL = f"(DATE '{PERIOD_AS_OF}' + INTERVAL 1 YEAR)::DATE"
AS_OF_SQL = f"DATE '{PERIOD_AS_OF}'"


def date_sql(col: str) -> str:
    t = f"trim({col})"
    return (
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
        f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END"
    )


def cost_sql(col: str) -> str:
    t = f"replace({col}, '$', '')"
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') "
        f"THEN TRY_CAST({t} AS DECIMAL(38,0)) END"
    )


def _key(cols) -> str:
    texts = [f"CAST({c} + CAST(0 AS DOUBLE) AS VARCHAR)" if c in COORDINATES else c for c in cols]
    return "md5(" + " || ".join(f"coalesce(length({t}) || ':' || {t}, 'n')" for t in texts) + ")"


def _order(cols, key: str) -> str:
    first = ["load_timestamp", "latest_action_date"]
    rest = [c for c in cols if c not in first and c != key]
    return ", ".join(f"{c} DESC NULLS LAST" for c in first + rest)


def staged_select(source: str) -> str:
    """Staged rows of a raw relation."""
    return f"""SELECT job_s1_no AS job_id, job_no AS job_number, job_type AS job_type_code,
        job_status AS job_status_code, job_status_descrp AS job_status, borough,
        house_no AS house_number, street_name, block, lot,
        CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
        {date_sql('pre_filing_date')} AS filing_date,
        {date_sql('latest_action_date')} AS latest_action_date,
        {date_sql('approved')} AS approval_date,
        {cost_sql('initial_cost')} AS initial_cost,
        building_type, existing_occupancy, proposed_occupancy,
        dobrundate AS dob_run_date, load_timestamp, {RUN_TS_SQL} AS update_timestamp
    FROM {source}"""


# The highest tier whose lower bound a cost reaches; a missing cost is in the top tier, one below zero in the lowest.
_TIER_NAMES = ", ".join(f"'{tier}'" for tier, *_ in COST_TIERS)
_TIERS_REACHED = " + ".join(f"CAST(s.initial_cost >= {least} AS INTEGER)" for _, _, least, _ in COST_TIERS[1:])
COST_TIER_SQL = f"[{_TIER_NAMES}][coalesce(1 + {_TIERS_REACHED}, {len(COST_TIERS)})]"


def enriched_select(staged: str, extra: str = "") -> str:
    """Enriched rows of a staged relation; `extra` carries more staged columns along."""
    days = "CAST(date_diff('day', s.filing_date, s.latest_action_date) AS INTEGER)"
    return f"""SELECT s.job_id, s.job_type_code, s.job_status_code, s.borough, s.house_number,
        s.street_name, s.block, s.lot, s.latitude, s.longitude, s.filing_date,
        s.latest_action_date, s.approval_date, s.initial_cost, s.building_type,
        s.existing_occupancy, s.proposed_occupancy, c.status_description, c.stage_group,
        c.is_active, c.is_approved, c.is_permit_issued, c.is_completed, c.is_disapproved,
        c.is_suspended,
        {days} AS days_in_review,
        CAST(date_diff('day', s.filing_date, s.approval_date) AS INTEGER) AS days_to_approval,
        coalesce(c.is_active = TRUE AND {days} > 180, FALSE) AS is_at_risk,
        {COST_TIER_SQL} AS cost_bucket,
        s.load_timestamp, {RUN_TS_SQL} AS update_timestamp{extra}
    FROM {staged} s LEFT JOIN job_status_codes c ON s.job_status_code = c.status_code"""


ENRICHED_ORDER = _order(ENRICHED_COLUMNS, "job_id")
STAGED_ORDER = _order(STAGED_COLUMNS, "job_id")
LOCATION_KEY_SQL = _key(LOCATION_COLUMNS)
JOB_TYPE_KEY_SQL = _key(JOB_TYPE_COLUMNS)
ENRICHED_LIST = ", ".join(ENRICHED_COLUMNS)


def latest_select(enriched: str) -> str:
    """Latest enriched version per non-NULL job id, plus every NULL-id row."""
    return f"""(SELECT {ENRICHED_LIST} FROM {enriched} WHERE job_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY {ENRICHED_ORDER}) = 1)
    UNION ALL (SELECT {ENRICHED_LIST} FROM {enriched} WHERE job_id IS NULL)"""


def dim_location_select(enriched: str) -> str:
    cols = ", ".join(LOCATION_COLUMNS)
    return f"""SELECT {LOCATION_KEY_SQL} AS location_key, {cols},
        max(load_timestamp) AS load_timestamp, {RUN_TS_SQL} AS update_timestamp
    FROM {enriched} GROUP BY {cols}"""


# The label table, written out as a SQL map; codes that it lacks get the label for other work.
_WORK_LABELS = ", ".join(f"'{code}': '{label}'" for code, label in JOB_TYPE_DESCRIPTIONS)
WORK_TYPE_SQL = f"coalesce((MAP {{{_WORK_LABELS}}})[job_type_code], '{OTHER_JOB_TYPE}')"


def dim_job_type_select(enriched: str) -> str:
    cols = ", ".join(JOB_TYPE_COLUMNS)
    return f"""SELECT {JOB_TYPE_KEY_SQL} AS job_type_key, job_type_code, {WORK_TYPE_SQL} AS job_type_description,
        building_type, existing_occupancy, proposed_occupancy,
        max(load_timestamp) AS load_timestamp, {RUN_TS_SQL} AS update_timestamp
    FROM {enriched} GROUP BY {cols}"""


def fact_select(latest: str) -> str:
    return f"""SELECT job_id, {LOCATION_KEY_SQL} AS location_key, {JOB_TYPE_KEY_SQL} AS job_type_key,
        cost_bucket, job_status_code, filing_date, latest_action_date, approval_date,
        initial_cost, days_in_review, days_to_approval, is_active, is_approved,
        is_permit_issued, is_completed, is_disapproved, is_suspended, is_at_risk,
        stage_group, load_timestamp
    FROM {latest}"""


def reporting_select(latest: str, dim_location: str, dim_job_type: str) -> str:
    """Reporting rows straight from the latest versions, blank where a dimension lacks their tuple."""
    place = f"{LOCATION_KEY_SQL} IN (SELECT location_key FROM {dim_location})"
    work = f"{JOB_TYPE_KEY_SQL} IN (SELECT job_type_key FROM {dim_job_type})"
    where = ", ".join(f"CASE WHEN {place} THEN {c} END AS {c}" for c in ("borough", "latitude", "longitude"))
    what = ", ".join(f"CASE WHEN {work} THEN {c} END AS {c}" for c in JOB_TYPE_COLUMNS)
    return f"""SELECT job_id, filing_date, latest_action_date, approval_date,
        make_date(year(filing_date), month(filing_date), 1) AS filing_month,
        make_date(year(filing_date), 1, 1) AS filing_year,
        initial_cost, cost_bucket, days_in_review, days_to_approval, job_status_code, status_description,
        stage_group, is_active, is_approved, is_permit_issued, is_completed, is_disapproved,
        is_suspended, is_at_risk, {where}, {what}, CASE WHEN {work} THEN {WORK_TYPE_SQL} END AS job_type_description
    FROM {latest}"""


DIM_DATE_SELECT = f"""SELECT CAST(d AS DATE) AS date_key, CAST(d AS DATE) AS date_day,
        CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
        CAST(month(d) AS INTEGER) AS month, strftime(d, '%b') AS month_name,
        CAST(day(d) AS INTEGER) AS day_of_month, strftime(d, '%a') AS day_name,
        dayofweek(d) IN (0, 6) AS is_weekend,
        CAST(date_trunc('month', d) AS DATE) AS month_start_date,
        CAST(date_trunc('year', d) AS DATE) AS year_start_date
    FROM range(DATE '2000-01-01', {CALENDAR_END_SQL}, INTERVAL 1 DAY) t(d)"""

_TIER_ROWS = ", ".join(f"('{tier}', {rank}, {least}, {'NULL' if below is None else below})" for tier, rank, least, below in COST_TIERS)
DIM_COST_BUCKET_SELECT = f"SELECT * FROM (VALUES {_TIER_ROWS}) t(cost_bucket, sort_order, min_cost, max_cost)"

# The whole full build as named relations.
FULL_BUILD_CTES = f"""staged AS ({staged_select('job_filings')}),
enriched AS ({enriched_select('staged')}),
latest AS ({latest_select('enriched')}),
dim_location AS ({dim_location_select('enriched')}),
dim_job_type AS ({dim_job_type_select('enriched')}),
dim_job_status AS (SELECT * FROM job_status_codes),
dim_date AS ({DIM_DATE_SELECT}),
dim_cost_bucket AS ({DIM_COST_BUCKET_SELECT}),
fact_filings AS ({fact_select('latest')}),
reporting AS ({reporting_select('latest', 'dim_location', 'dim_job_type')})"""


def over_full_build(select: str) -> str:
    """A statement that runs `select` with the full-build relations in scope."""
    return f"WITH {FULL_BUILD_CTES}\n{select}"


# Runs in delivery order and the rows each incremental load stages.
# An incremental run stages rows with a filing id strictly above the
# greatest staged load time so far; as staged times only grow, that mark is
# the running maximum of each run's greatest id-carrying load time (all of
# run 1's rows count, since run 1 is a full build).
REPLAY_CTES = f"""runs AS (
    SELECT dobrundate, row_number() OVER (ORDER BY CAST(strptime(dobrundate, '%m/%d/%Y') AS DATE)) AS run_no
    FROM (SELECT DISTINCT dobrundate FROM job_filings)),
raw_runs AS (SELECT j.*, r.run_no FROM job_filings j JOIN runs r USING (dobrundate)),
run_max AS (
    SELECT run_no, max(load_timestamp) FILTER (WHERE run_no = 1 OR job_s1_no IS NOT NULL) AS m
    FROM raw_runs GROUP BY run_no),
run_marks AS (
    SELECT run_no, max(m) OVER (ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_mark
    FROM run_max),
loaded AS (
    SELECT raw_runs.* FROM raw_runs JOIN run_marks USING (run_no)
    WHERE run_no = 1 OR (job_s1_no IS NOT NULL
        AND load_timestamp > coalesce(prev_mark, TIMESTAMP '1900-01-01'))),
r_staged AS ({staged_select('loaded').replace('FROM loaded', ', run_no FROM loaded')}),
r_enriched AS (
    SELECT * FROM ({enriched_select('r_staged', ', s.run_no')}) e
    WHERE run_no = 1 OR (days_in_review >= 0 AND days_to_approval >= 0)),
r_latest AS ({latest_select('r_enriched')}),
r_dim_location AS ({dim_location_select("(SELECT * FROM r_enriched WHERE borough IS NOT NULL OR run_no = 1)")}),
r_dim_job_type AS ({dim_job_type_select("(SELECT * FROM r_enriched WHERE job_type_code IS NOT NULL OR run_no = 1)")}),
r_fact AS ({fact_select('r_latest')}),
r_reporting AS ({reporting_select('r_latest', 'r_dim_location', 'r_dim_job_type')})"""


def over_replay(select: str) -> str:
    """A statement with the replayed relations (prefixed r_) and the full build in scope."""
    return f"WITH {FULL_BUILD_CTES},\n{REPLAY_CTES}\n{select}"


# The split used by the single-step incremental queries: every delivery but
# the last, and the last delivery's date.
LAST_RUN_CTES = f"""last_run AS (SELECT max(CAST(strptime(dobrundate, '%m/%d/%Y') AS DATE)) AS d FROM job_filings),
prior_raw AS (SELECT * FROM job_filings WHERE CAST(strptime(dobrundate, '%m/%d/%Y') AS DATE) <> (SELECT d FROM last_run)),
last_raw AS (SELECT * FROM job_filings WHERE CAST(strptime(dobrundate, '%m/%d/%Y') AS DATE) = (SELECT d FROM last_run)),
p_staged AS ({staged_select('prior_raw')}),
p_enriched AS ({enriched_select('p_staged')}),
p_latest AS ({latest_select('p_enriched')}),
p_dim_location AS ({dim_location_select('p_enriched')}),
p_dim_job_type AS ({dim_job_type_select('p_enriched')}),
p_fact AS ({fact_select('p_latest')}),
inc_staged AS (
    SELECT * FROM staged WHERE job_id IS NOT NULL
    AND load_timestamp > coalesce((SELECT max(load_timestamp) FROM p_staged), TIMESTAMP '1900-01-01')),
inc_enriched AS (
    SELECT * FROM ({enriched_select('inc_staged')}) e
    WHERE load_timestamp > coalesce((SELECT max(load_timestamp) FROM p_enriched), TIMESTAMP '1900-01-01')
      AND days_in_review >= 0 AND days_to_approval >= 0),
n_enriched AS (SELECT * FROM p_enriched UNION ALL SELECT * FROM inc_enriched)"""


def over_last_run(select: str) -> str:
    """A statement with the prior build (p_), the increment (inc_) and the full build in scope."""
    return f"WITH {FULL_BUILD_CTES},\n{LAST_RUN_CTES}\n{select}"

"""Tax lots as single records, and the building projects on them.

Lots are delivered in several spellings: with and without leading zeros,
outer spaces or capitals. They are brought to one form before anything is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permitflow.operators.build_sql import over_full_build

TAX_LOT = ("borough", "block", "lot")
NUMBER_WIDTH = 5


def _number(text: str) -> Column:
    trimmed = F.trim(text)
    return F.when(F.length(trimmed) < NUMBER_WIDTH, F.lpad(trimmed, NUMBER_WIDTH, "0")).otherwise(trimmed)


def on_tax_lots(filings: DataFrame) -> DataFrame:
    """Filings with borough, block and lot in normal form; those that lack one are left out."""
    normal = filings.withColumns({"borough": F.upper(F.trim("borough")), "block": _number("block"), "lot": _number("lot")})
    return normal.dropna(subset=list(TAX_LOT))


def tax_lot_register(filings: DataFrame) -> DataFrame:
    """One row per tax lot: its usual address and position, and a summary of its filings.

    `filings` are current filings with their location. Every filing is counted once
    for its address and once for its position. Spark adds these up per task before
    the shuffle, so a lot with a large share of all filings reaches the next step as
    a row per spelling.
    """
    address = F.struct("house_number", "street_name")
    position = F.struct("latitude", "longitude")
    no_address, no_position = (F.lit(None).cast(kind) for kind in ("struct<house_number:string,street_name:string>", "struct<latitude:double,longitude:double>"))
    places = F.array(
        F.struct(F.lit(True).alias("counts"), address.alias("address"), no_position.alias("position")),
        F.struct(F.lit(False).alias("counts"), no_address.alias("address"), position.alias("position")),
    )
    spelt = on_tax_lots(filings).select("*", F.explode(places).alias("place"))
    spellings = spelt.groupBy(*TAX_LOT, "place").agg(
        F.count("*").alias("jobs"),
        F.count_if("is_active").alias("active_jobs"),
        F.count_if("is_at_risk").alias("at_risk_jobs"),
        F.sum("initial_cost").alias("total_cost"),
        F.min("filing_date").alias("first_filing_date"),
        F.max("latest_action_date").alias("last_action_date"),
    )

    def usual(pair: str, first: str, second: str) -> Column:
        value = F.col(f"place.{pair}")
        whole = value[first].isNotNull() & value[second].isNotNull()
        return F.min(F.when(whole, F.struct((-F.col("jobs")).alias("fewer"), value[first].alias(first), value[second].alias(second)))).alias(pair)

    def once(total: str) -> Column:
        return F.sum(F.when(F.col("place.counts"), F.col(total))).alias(total)

    lots = spellings.groupBy(*TAX_LOT).agg(
        usual("address", "house_number", "street_name"),
        usual("position", "latitude", "longitude"),
        *(once(c) for c in ("jobs", "active_jobs", "at_risk_jobs", "total_cost")),
        F.min("first_filing_date").alias("first_filing_date"),
        F.max("last_action_date").alias("last_action_date"),
    )
    usual_place = ("address.house_number", "address.street_name", "position.latitude", "position.longitude")
    cost = F.col("total_cost").cast("decimal(38,0)").alias("total_cost")
    return lots.select(*TAX_LOT, *usual_place, "jobs", "active_jobs", "at_risk_jobs", cost, "first_filing_date", "last_action_date")


def site_projects(filings: DataFrame) -> DataFrame:
    """One row per project: filings of a tax lot that share days, directly or through others.

    Filings that start on the same day share it. They are added up first, so the
    window over a lot sees at most a row per day, even for the busiest lot.
    """
    runs = on_tax_lots(filings).filter("latest_action_date >= filing_date")
    days = runs.groupBy(*TAX_LOT, "filing_date").agg(
        F.max("latest_action_date").alias("until"),
        F.count("*").alias("filings"),
        *(F.count_if(f"is_{flag}").alias(f"{flag}_filings") for flag in ("active", "completed", "at_risk")),
        F.sum("initial_cost").alias("total_cost"),
    )
    in_order = Window.partitionBy(*TAX_LOT).orderBy("filing_date")
    busy_until = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("filing_date") > busy_until, 1).otherwise(0)
    numbered = days.withColumn("starts", starts).withColumn("project", F.sum("starts").over(in_order))
    return (
        numbered.groupBy(*TAX_LOT, "project")
        .agg(
            F.min("filing_date").alias("project_start"),
            F.max("until").alias("project_end"),
            *(F.sum(c).alias(c) for c in ("filings", "active_filings", "completed_filings", "at_risk_filings")),
            F.sum("total_cost").cast("decimal(38,0)").alias("total_cost"),
        )
        .drop("project")
    )


# Reference SQL (DuckDB, over job_filings and job_status_codes).
def _number_sql(c: str) -> str:
    return f"repeat('0', greatest(0, {NUMBER_WIDTH} - length(trim({c}, ' ')))::INT) || trim({c}, ' ')"


_ON_LOTS_SQL = f""", on_lots AS (
    SELECT * REPLACE (upper(trim(borough, ' ')) AS borough, {_number_sql('block')} AS block, {_number_sql('lot')} AS lot)
    FROM latest WHERE borough IS NOT NULL AND block IS NOT NULL AND lot IS NOT NULL)"""


def _usual_sql(name: str, a: str, b: str) -> str:
    return f"""{name} AS (
    SELECT borough, block, lot, {a}, {b} FROM on_lots WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY borough, block, lot, {a}, {b}
    QUALIFY row_number() OVER (PARTITION BY borough, block, lot ORDER BY count(*) DESC, {a}, {b}) = 1)"""


TAX_LOT_REGISTER_SQL = over_full_build(
    f"""{_ON_LOTS_SQL}, {_usual_sql('address', 'house_number', 'street_name')}, {_usual_sql('position', 'latitude', 'longitude')},
lots AS (
    SELECT borough, block, lot, count(*) AS jobs, count(*) FILTER (WHERE is_active) AS active_jobs,
        count(*) FILTER (WHERE is_at_risk) AS at_risk_jobs, sum(initial_cost) AS total_cost,
        min(filing_date) AS first_filing_date, max(latest_action_date) AS last_action_date
    FROM on_lots GROUP BY borough, block, lot)
SELECT lots.*, house_number, street_name, latitude, longitude
FROM lots LEFT JOIN address USING (borough, block, lot) LEFT JOIN position USING (borough, block, lot)"""
)
# A project starts on each filing's first day that no other filing of the lot covers from before.
SITE_PROJECTS_SQL = over_full_build(
    f"""{_ON_LOTS_SQL}, spans AS (SELECT * FROM on_lots WHERE latest_action_date >= filing_date),
heads AS (
    SELECT DISTINCT borough, block, lot, filing_date AS project_start FROM spans s WHERE NOT EXISTS (
        SELECT 1 FROM spans o WHERE o.borough = s.borough AND o.block = s.block AND o.lot = s.lot
            AND o.filing_date < s.filing_date AND o.latest_action_date >= s.filing_date))
SELECT s.borough, s.block, s.lot, h.project_start, max(latest_action_date) AS project_end, count(*) AS filings,
    count(*) FILTER (WHERE is_active) AS active_filings, count(*) FILTER (WHERE is_completed) AS completed_filings,
    count(*) FILTER (WHERE is_at_risk) AS at_risk_filings, sum(initial_cost) AS total_cost
FROM spans s ASOF JOIN heads h
    ON s.borough = h.borough AND s.block = h.block AND s.lot = h.lot AND s.filing_date >= h.project_start
GROUP BY ALL"""
)

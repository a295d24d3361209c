"""URL filter by host reputation.

Each labelled page is a trial of its host: good or bad. Few hosts have many
labelled pages, so a host's rate of bad pages is shrunk towards that of its
registered domain, which is shrunk towards that of its suffix, and that towards
the rate of all pages. Each step is a beta-binomial posterior whose prior has
the mean of the level above. How much that prior weighs is fitted to the data: the
more the rates within a level differ by more than chance, the less it weighs. A host without labelled pages has the rate of the
nearest level that has some. A url is blocked where even the lower bound of the
posterior rate is too high.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitflow.llm.storage import sized, stored

LEAST_PRIOR, MOST_PRIOR = 1.0, 1000.0  # labelled pages that the level above may count for
PRIOR_PAGES = 10.0  # the same where no level has two labelled pages to tell from
BOUND_DEVIATIONS = 1.645  # 95 % of the posterior lies above the bound
MOST_BAD = 0.5  # greatest lower bound of the bad-page rate that is allowed

_URL = "(?s)^.*?://([^/?#]*)([^?#]*)"
# Suffixes under which anyone registers names: one label, a general one below a country's, or a site host.
_SUFFIX = r"(?:(?:ac|co|com|edu|go|gob|gov|mil|ne|net|or|org)\.[a-z]{2}|blogspot\.com|github\.io|netlify\.app|pages\.dev|wordpress\.com|[^.]+)"
_NUMERIC = r"^(?:[0-9]+(?:\.[0-9]+){3}|\[.*\])$"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host with its subdomains, for paths that begin with `path`."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """What follows the first `://` up to a slash, question mark, hash or the end, with A-Z as a-z."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _name(host: Column) -> Column:
    """The host without user, port and final dot."""
    return F.regexp_replace(host, r"^.*@|\.?(?::[0-9]*)?$", "")


def registered_domain(host: Column) -> Column:
    """The public suffix and the label before it; a numeric address is its own."""
    name = _name(host)
    return F.when(name.rlike(_NUMERIC), name).otherwise(F.regexp_extract(name, rf"(?:^|\.)((?:[^.]+\.)?{_SUFFIX})$", 1))


def public_suffix(host: Column) -> Column:
    """What names are registered under, such as `com` or `co.uk`; empty for numeric addresses."""
    name = _name(host)
    return F.when(name.rlike(_NUMERIC), "").otherwise(F.regexp_extract(name, rf"(?:^|\.)({_SUFFIX})$", 1))


def matching_rule(rules: list[UrlRule], host: Column, path: Column) -> Column:
    """Struct of the longest rule that fits (name, verdict), or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        found = F.when(rule.fits(host, path), F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def bad_floor(rate: Column, pages: Column, prior: Column) -> Column:
    """Lower bound of the posterior rate of a host with so many labelled pages and a prior of that weight."""
    bound = rate - BOUND_DEVIATIONS * F.sqrt(rate * (1 - rate) / (pages + prior + 1))
    return F.when(bound < 0, 0.0).otherwise(bound)


def fitted_prior(groups: DataFrame, bad: str, pages: str, above: str) -> float:
    """Pages that the level above counts for, from how far the groups' bad pages stray from its rate.

    In a beta-binomial, the variance exceeds that of independent pages by a
    factor of 1 + (pages - 1) / (prior + 1); sums over all groups give the prior.
    """
    n, rate = F.col(pages), F.col(above)
    chance = n * rate * (1 - rate)
    row = groups.agg(F.sum((F.col(bad) - n * rate) ** 2 - chance).alias("excess"), F.sum(chance * (n - 1)).alias("most")).first()
    if not row.most:
        return PRIOR_PAGES
    alike = row.excess / row.most
    return MOST_PRIOR if alike <= 0 else min(max(1 / alike - 1, LEAST_PRIOR), MOST_PRIOR)


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Per host with labelled pages: `pages`, `bad_pages`, posterior `bad_rate` and its lower bound `bad_floor`.

    The levels above follow: `domain`, `domain_rate`, `suffix`, `suffix_rate`
    and `overall_rate`, and `prior_pages`, which a host's domain counts for. `outcomes` has host and bad (boolean), one row per
    labelled page; rows with a null in either are left out. Pages are summed per
    host before any shuffle, so a host with most of the pages costs no more than
    another.
    """
    known = outcomes.filter(F.col("host").isNotNull() & F.col("bad").isNotNull())
    hosts = stored(known.groupBy("host").agg(F.count("*").alias("pages"), F.sum(F.col("bad").cast("long")).alias("bad_pages")), "host-outcomes")
    levels = hosts.withColumns({"domain": registered_domain(F.col("host")), "suffix": public_suffix(F.col("host"))})

    sums = [F.sum("pages").alias("level_pages"), F.sum("bad_pages").alias("level_bad")]

    def shrunk(groups: DataFrame, bad: str, pages: str, above: str, rate: str) -> tuple[DataFrame, float]:
        prior = fitted_prior(groups, bad, pages, above)
        return groups.withColumn(rate, (F.col(bad) + prior * F.col(above)) / (F.col(pages) + prior)), prior

    total = levels.agg(*sums).first()
    overall = F.lit(((total.level_bad or 0) + 1) / ((total.level_pages or 0) + 2))
    suffixes, _ = shrunk(levels.groupBy("suffix").agg(*sums).withColumn("overall_rate", overall), "level_bad", "level_pages", "overall_rate", "suffix_rate")
    domains = levels.groupBy("domain", "suffix").agg(*sums).join(suffixes.select("suffix", "suffix_rate", "overall_rate"), "suffix")
    domains, _ = shrunk(domains, "level_bad", "level_pages", "suffix_rate", "domain_rate")
    rated = levels.join(domains.select("domain", "domain_rate", "suffix_rate", "overall_rate"), "domain")
    rated, prior = shrunk(rated, "bad_pages", "pages", "domain_rate", "bad_rate")
    floor = bad_floor(F.col("bad_rate"), F.col("pages"), F.lit(prior))
    return rated.select("host", "pages", "bad_pages", "bad_rate", floor.alias("bad_floor"), "domain", "domain_rate", "suffix", "suffix_rate", "overall_rate", F.lit(prior).alias("prior_pages"))


def filter_urls(pages: DataFrame, reputation: DataFrame, rules: list[UrlRule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per input row: id, `host`, `path`, `rule` that fits, `verdict`, and the host's `bad_rate` and `bad_floor`.

    The longest rule decides; without one, the host's reputation does. A host
    without labelled pages is judged as one with none yet in its registered
    domain, or else its suffix, or else among all hosts. Urls that are null or
    have no `://` are allowed unless a rule says otherwise, and so is every url
    if no page at all is labelled.
    """
    url = F.col("url")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select("id", url_host(url).alias("host"), url_path(url).alias("path"))
    known = stored(reputation, "host-reputation")
    rated = rows.join(sized(known.select("host", "bad_rate", "bad_floor"), 200_000), "host", "left")
    rated = rated.withColumns({"domain": registered_domain(F.col("host")), "suffix": public_suffix(F.col("host"))})
    for level in ("domain", "suffix"):
        rates = stored(known.groupBy(level).agg(F.first(f"{level}_rate").alias(f"{level}_rate")), f"{level}-reputation")
        rated = rated.join(sized(rates, 200_000), level, "left")
    first = known.select("overall_rate", "prior_pages").first()
    above = F.when(F.col("host") != "", F.coalesce("domain_rate", "suffix_rate", F.lit(first and first.overall_rate).cast("double")))
    rated = rated.withColumns({"bad_rate": F.coalesce("bad_rate", above), "bad_floor": F.coalesce("bad_floor", bad_floor(above, F.lit(0), F.lit(first.prior_pages if first else PRIOR_PAGES)))})
    rule = matching_rule(rules, F.col("host"), F.col("path"))
    by_host = F.when(F.col("bad_floor") > MOST_BAD, "block").otherwise("allow")
    return rated.withColumn("found", rule).select("id", "host", "path", F.col("found.name").alias("rule"), F.coalesce("found.verdict", by_host).alias("verdict"), "bad_rate", "bad_floor")


def article_key(html: Column) -> Column:
    """Hash of a page's article text without its title, white space as one space; equals `text_key` of the same text."""
    body = F.regexp_extract(html, r"(?s)<article[^>]*>(.*?)(?:</article>|<footer|$)", 1)
    plain = F.regexp_replace(F.regexp_replace(body, r"(?s)<h1[^>]*>.*?</h1>", " "), "<[^>]*>", " ")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&#x27;", "'"), ("&nbsp;", " "), ("&amp;", "&")):
        plain = F.replace(plain, F.lit(entity), F.lit(char))
    return text_key(plain)


def text_key(text: Column) -> Column:
    """Hash of a text with white space as one space; null for an empty text."""
    spaced = F.trim(F.regexp_replace(text, r"\s+", " "))
    return F.when(F.length(spaced) > 0, F.xxhash64(spaced))


def page_outcomes(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """`host` and `bad` per page whose article is the text of a labelled document.

    A text is bad if most of its labelled copies are of low quality or toxic.
    """
    texts = documents.select("doc_id", text_key(F.col("text")).alias("key")).filter(F.col("key").isNotNull())
    judged = labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad")).filter(F.col("bad").isNotNull())
    by_text = texts.join(judged, "doc_id").groupBy("key").agg((F.avg("bad") > 0.5).alias("bad"))
    keys = pages.select(url_host(F.col("url")).alias("host"), article_key(F.col("html")).alias("key")).filter(F.col("key").isNotNull() & (F.col("host") != ""))
    return keys.join(by_text, "key").select("host", "bad")

"""URL allow/block rules, with blocks propagated to aliases via redirects and canonical links.

Everything here runs in the JVM.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    least,
    length,
    lit,
    lower,
    nullif,
    nvl2,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    startswith,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from candlewright.functions.columns import with_columns_evaluated_once
from candlewright.llm.components import connected_components
from candlewright.llm.execution import materialize
from candlewright.llm.expressions import indices, let, null_to_empty
from candlewright.operators.joins import join_dimension

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_STRIP_PATTERN = r"^(.*@)?((www|m)\.(?=.*\.))?|\.?(:(80|443))?$"
_TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|gclid|fbclid|msclkid)="
# Comments and scripts are matched only to skip any tags inside them.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for :func:`apply_url_rules` from a few (verdict, host, path) tuples."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict:string,host:string,path:string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def apply_url_rules(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for each ``url``.

    ``rules`` (verdict, host, path) can be any size. A rule matches by path prefix on its host and
    all subdomains. The longest match takes precedence, and ties resolve to allow. ``links`` has
    two columns of URLs that point to the same page, such as crawler redirects or the output of
    :func:`extract_declared_aliases` or :func:`infer_aliases`. Scheme and fragment are ignored.

    A URL that matches a rule gets that rule's verdict, so an explicit allow overrides any alias.
    An unmatched URL is blocked if it is transitively linked to a blocked URL, crawled or not; the
    lexicographically smallest such URL is its ``blocked_alias``. All other URLs are allowed.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases. All rows are
    preserved, including duplicates, and empty input gives empty output. Existing columns with the
    output names are replaced. Rules without a host and links with a null endpoint are ignored.
    """
    endpoints = {f"end_{i}": _normalize_url(links[i]) for i in range(2)}
    edges = with_columns_evaluated_once(links, endpoints).select(*endpoints)
    blocked_aliases = _find_blocked_aliases(connected_components(edges), rules)
    rows = pages.select(
        struct("*").alias("row"), _normalize_url(col("url")).alias("address")
    )
    rule_matches = materialize(_match_best_rules(rows.select("address"), rules))
    alias = when(
        col("rule").isNull(), substring("blocked_alias", len("://") + 1, 2**31 - 1)
    )
    output_row = (
        col("row")
        .withField("host", _extract_host(col("row.url")))
        .withField("path", _path(col("row.url")))
        .withField("rule", col("rule"))
        .withField("verdict", coalesce("verdict", nvl2(alias, lit(BLOCK), lit(ALLOW))))
        .withField("blocked_alias", alias)
    )
    joined = rows.join(rule_matches, "address", "left").join(
        blocked_aliases, "address", "left"
    )
    return joined.select(output_row.alias("row")).select("row.*")


def extract_declared_aliases(pages: DataFrame) -> DataFrame:
    """Extract a (url, target) row for each canonical link and meta refresh redirect in ``html``."""
    tags = array_remove(regexp_extract_all("html", lit(_HEAD_TAG_PATTERN), 1), "")
    tag = col("tag")
    is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(^|\s)canonical(\s|$)"
    )
    is_refresh = tag.ilike("meta%") & (
        lower(_extract_attribute(tag, "http-equiv")) == "refresh"
    )
    target_pattern = r"""(?i)^[\d.\s]*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""
    href = when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh,
        trim(regexp_extract(_extract_attribute(tag, "content"), target_pattern, 1)),
    )
    return (
        pages.select("url", explode(tags).alias("tag"))
        .select("url", replace(href, lit("&amp;"), lit("&")).alias("href"))
        .filter(col("href") != "")
        .select("url", _resolve_url(col("url"), col("href")).alias("target"))
    )


def infer_aliases(pages: DataFrame) -> DataFrame:
    """Return (url, target) for each URL variant that sites commonly redirect to a canonical form.

    The canonical form has no user name, default port, ``www.`` or ``m.`` prefix, dot segments,
    index file or tracking parameters. These variants are also common ways to bypass a rule.
    """
    url = col("url")
    host = regexp_replace(_extract_host(url), _HOST_STRIP_PATTERN, "")
    path = regexp_replace(
        _remove_dot_segments(_path(url)), r"/index\.(html?|php)$", "/"
    )
    parameters = regexp_extract_all(_extract_url_part(url, 3), lit(r"[?&]([^&]+)"), 1)
    query = array_join(
        F.filter(parameters, lambda p: ~p.rlike(_TRACKING_PARAMETER_PATTERN)), "&"
    )
    target = concat_ws("?", concat(lit("https://"), host, path), nullif(query, lit("")))
    candidates = with_columns_evaluated_once(pages.select("url"), {"target": target})
    return candidates.filter(_normalize_url(url) != _normalize_url(col("target")))


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(null_to_empty(url), _URL_PATTERN, group)


def _extract_host(url: Column) -> Column:
    return translate(_extract_url_part(url, 1), _UPPER, _LOWER)


def _path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def _normalize_url(url: Column) -> Column:
    """Drop the scheme and fragment, keeping ``://`` so the URL parses; null if it has no host."""
    normalized = concat(
        lit("://"), _extract_host(url), _path(url), _extract_url_part(url, 3)
    )
    return when(_extract_url_part(url, 1) != "", normalized)


def _match_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return distinct rows whose ``address`` has a match, with the best ``rule`` and ``verdict``."""
    # Longer suffixes cannot match any rule, and generating them all is quadratic in host length.
    max_labels = (
        rules.agg(F.max(size(split(null_to_empty("host"), r"\.")))).first()[0] or 0
    )

    def build_host_suffixes(labels: Column) -> Column:
        offsets = indices(least(size(labels), lit(max_labels)))
        return transform(
            offsets, lambda i: array_join(F.slice(labels, -i - 1, i + 1), ".")
        )

    domain = translate("host", _UPPER, _LOWER)
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        raise_error(lit(f"a rule's verdict must be {ALLOW} or {BLOCK}"))
    )
    domain_rules = rules.select(
        domain.alias("domain"),
        null_to_empty("path").alias("prefix"),
        verdict.alias("verdict"),
    )
    address = col("address")
    domains = explode(let(split(_extract_host(address), r"\."), build_host_suffixes))
    rule = concat("domain", "prefix")
    precedence = struct(
        length(rule), col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    return (
        join_dimension(
            addresses.withColumn("domain", domains), domain_rules, ["domain"]
        )
        .filter(startswith(_path(address), "prefix"))
        .groupBy(*addresses.columns)
        .agg(F.max(precedence).alias("best"))
        .select(*addresses.columns, "best.rule", "best.verdict")
    )


def _find_blocked_aliases(components: DataFrame, rules: DataFrame) -> DataFrame:
    """Map each ``address`` in a component containing a blocked URL to its ``blocked_alias``."""
    roots = components.select("component").distinct().select("component", "component")
    members = components.union(roots).toDF("address", "component")
    blocked_components = (
        _match_best_rules(members, rules)
        .filter(col("verdict") == BLOCK)
        .groupBy("component")
        .agg(F.min("address").alias("blocked_alias"))
    )
    return members.join(materialize(blocked_components), "component").drop("component")


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|\S*)""", 1)
    return trim(regexp_replace(value, """^["']""", ""))


def _resolve_url(base: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base``; null for bare fragments and URIs like ``mailto:``."""
    scheme = substring_index(base, "://", 1)
    href_path = regexp_extract(href, r"^[^?#]*", 0)
    base_dir = regexp_extract(_path(base), r"(?s)^(.*)/", 1)
    path = (
        when(href_path == "", _path(base))
        .when(href_path.startswith("/"), _remove_dot_segments(href_path))
        .otherwise(_remove_dot_segments(concat(base_dir, lit("/"), href_path)))
    )
    query_and_fragment = regexp_extract(href, r"(?s)[?#].*", 0)
    return (
        when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), href)
        .when(href.rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:|#)"), lit(None))
        .when(href.startswith("//"), concat(scheme, lit(":"), href))
        .otherwise(
            concat(scheme, lit("://"), _extract_host(base), path, query_and_fragment)
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", regexp_extract(acc, r"(?s)^(.*)/", 1))
            .otherwise(concat(acc, lit("/"), segment))
        )

    terminated_path = regexp_replace(path, r"/(\.\.?)$", "/$1/")
    return aggregate(
        regexp_extract_all(terminated_path, lit("/([^/]*)"), 1), lit(""), apply_segment
    )

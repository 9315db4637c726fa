"""URL filtering that follows redirects and canonical links, using built-in Spark functions.

A blocklist is easy to evade with a mirror or a short link. URLs connected by redirects or canonical
links are aliases of one page, so a block on any of them propagates to the whole connected
component. Only an explicit allow rule overrides a propagated block.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    every,
    explode,
    explode_outer,
    greatest,
    left,
    length,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring,
    substring_index,
    translate,
    trim,
    when,
)

from forecourt.operators.components import connected_components
from forecourt.operators.skew import lookup_join
from forecourt.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Up to this many rules are inlined in the query plan to avoid shuffles. Larger rule sets are joined.
MAX_INLINE_RULES = 1000

# Captures the host, path and query after the first "://".
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched only to skip the tags inside them.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)


@dataclass(frozen=True)
class Rule:
    """Allows or blocks URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}.")
        if (
            not self.host
            or set(self.host) & set("/" + ascii_uppercase)
            or self.path[:1] not in "/"
        ):
            raise ValueError(
                "A rule needs a host in lower case, and a path that starts with '/'."
            )

    @property
    def name(self) -> str:
        """Host and path together, like ``example.com/en/``."""
        return self.host + self.path


Rules = Sequence[Rule] | DataFrame


def apply_url_rules(df: DataFrame, rules: Rules, links: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for each row's ``url``.

    ``rules`` is a list, or a DataFrame of any size with the fields of ``Rule``. In a DataFrame, a
    null path defaults to ``/``, rows with a null host or verdict are ignored, and any other invalid
    rule raises an error.

    ``links`` holds the absolute ``source`` and ``target`` URLs of redirects and canonical links,
    from ``extract_page_links`` or a crawler log. These URLs need not appear in ``df``.

    The longest matching rule wins. Ties go to the longer host, then to allow. A URL with no matching
    rule is blocked if a rule blocks any of its aliases, and allowed otherwise; ``blocked_alias`` is
    the smallest such alias. Aliases ignore the scheme and fragment, and are also followed through
    allowed URLs.

    A null URL, or one without ``://``, has an empty host and path and no alias, and is allowed.
    Duplicate rows are preserved. Existing columns with the output names are replaced and others are
    kept. Links with a null endpoint are ignored. Without links only direct rule matches apply, and
    empty input gives an empty result.
    """
    rules = _prepare_rules(df.sparkSession, rules)
    keyed = df.select(struct("*").alias("row"), _page_key(col("url")).alias("node"))
    joined = lookup_join(keyed, _find_blocked_aliases(links, rules), "node", "left")

    url = col("row.url")
    parsed = joined.withColumns({"host": extract_host(url), "path": extract_path(url)})
    with_rule = _with_matching_rule(parsed, rules)
    blocked_alias = when(col("rule").isNull(), col("blocked_alias"))
    is_blocked = col("blocks") | blocked_alias.isNotNull()
    new_columns = {name: col(name) for name in ("host", "path", "rule")}
    new_columns |= {
        "verdict": when(is_blocked, BLOCK).otherwise(ALLOW),
        "blocked_alias": blocked_alias,
    }
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return with_rule.select(row.alias("row")).select("row.*")


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refresh redirects in ``html`` as ``source`` and ``target``.

    Targets are resolved against the page's ``url``. A page without HTML or a URL has no links.
    """
    tags = array_remove(regexp_extract_all("html", lit(_TAG_PATTERN), 1), "")
    page_tags = pages.select(
        col("url").alias("source"), explode_outer(tags).alias("tag")
    )

    is_link = col("tag").ilike("link%")
    refresh_pattern = r"""(?is)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""
    target = when(
        is_link & _extract_attribute("rel").rlike(r"(?i)(^|\s)canonical(\s|$)"),
        _extract_attribute("href"),
    ).when(
        ~is_link & _extract_attribute("http-equiv").ilike("refresh"),
        regexp_extract(_extract_attribute("content"), refresh_pattern, 1),
    )
    raw_links = page_tags.withColumn(
        "href", trim(replace(target, lit("&amp;"), lit("&")))
    )
    valid_links = raw_links.filter((col("href") != "") & col("source").contains("://"))
    return valid_links.select(
        "source", _resolve_url(col("source"), col("href")).alias("target")
    )


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))


def _page_key(url: Column) -> Column:
    """Build a page's join key from its host, path and query. Return null if there is no host."""
    path = when(extract_path(url) == "", "/").otherwise(extract_path(url))
    return concat(nullif(extract_host(url), lit("")), path, _part(url, 3))


def _prepare_rules(spark: SparkSession, rules: Rules) -> Rules:
    """Return a short list unchanged; otherwise materialize ``blocks`` per ``host`` and ``path``."""
    if not isinstance(rules, DataFrame):
        if len(rules) <= MAX_INLINE_RULES:
            return rules
        rules = spark.createDataFrame(
            list(map(astuple, rules)), ["verdict", "host", "path"]
        )
    path = coalesce("path", lit("/"))
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & col("host").rlike(r"\A[^/A-Z]+\z")
        & path.rlike(r"\A(/|\z)")
    )
    validation_error = raise_error(
        concat_ws(" ", lit("Not a rule:"), "verdict", "host", path)
    )
    is_block = when(is_valid, col("verdict") == BLOCK).otherwise(validation_error)
    grouped_rules = rules.dropna(subset=["verdict", "host"]).groupBy(
        "host", path.alias("path")
    )
    return materialize(grouped_rules.agg(every(is_block).alias("blocks")))


def _with_matching_rule(df: DataFrame, rules: Rules) -> DataFrame:
    """Add the best matching ``rule`` for each ``host`` and ``path``, and its ``blocks`` flag."""
    if isinstance(rules, DataFrame):
        keyed_urls = df.withColumn("place", concat("host", "path"))
        return lookup_join(
            keyed_urls,
            materialize(_match_rules_by_join(keyed_urls, rules)),
            "place",
            "left",
        )
    with_rule = df.withColumn("rule", _match_inline_rule(rules))
    return with_rule.withColumn("blocks", _is_block_rule(col("rule"), rules))


def _match_rules_by_join(keyed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the best matching rule for each ``place`` that has one, using only equi-joins.

    A URL is looked up once per distinct path length among its host's rules, not once per rule. Even
    a host with a million blocked pages therefore needs only a few lookups per URL.
    """
    max_labels = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    suffixes = array(
        *(
            substring_index("host", ".", -num_labels)
            for num_labels in range(1, max_labels + 1)
        )
    )
    url_suffixes = keyed_urls.select(
        "place", "path", explode(array_distinct(suffixes)).alias("suffix")
    )
    path_lengths = rules.select(
        col("host").alias("suffix"), length("path").alias("length")
    )
    rule_name = concat("suffix", left("path", col("length"))).alias("rule")
    candidates = lookup_join(url_suffixes, path_lengths.distinct(), "suffix").select(
        "place", "suffix", rule_name
    )
    named_rules = rules.select(concat("host", "path").alias("rule"), "blocks")
    priority = struct(length("rule"), length("suffix"), "rule", "blocks")
    best_matches = (
        lookup_join(candidates, named_rules, "rule")
        .groupBy("place")
        .agg(F.max(priority).alias("best"))
    )
    return best_matches.select("place", "best.rule", "best.blocks")


def _match_inline_rule(rules: Sequence[Rule]) -> Column:
    """Return the name of the best matching rule for ``host`` and ``path``.

    Needs only one hash set lookup per distinct rule shape (host label count and path length).
    """
    shapes = sorted({(rule.host.count(".") + 1, len(rule.path)) for rule in rules})
    if not shapes:
        return lit(None).cast("string")
    candidates = []
    for num_labels, path_length in shapes:
        suffix = substring_index("host", ".", -num_labels)
        name = concat(suffix, substring("path", 1, path_length))
        candidates.append(struct(length(name), length(suffix), name.alias("name")))
    rule_names = sorted({rule.name for rule in rules})
    return array_max(
        F.filter(array(*candidates), lambda x: x["name"].isin(rule_names))
    )["name"]


def _is_block_rule(rule_name: Column, rules: Sequence[Rule]) -> Column:
    allowed_names = {rule.name for rule in rules if rule.verdict == ALLOW}
    return rule_name.isin(sorted({rule.name for rule in rules} - allowed_names))


def _find_blocked_aliases(links: DataFrame, rules: Rules) -> DataFrame:
    """Map each ``node`` in a component containing blocked URLs to the smallest of those URLs."""
    edges = links.select(
        _page_key(col("source")).alias("a"), _page_key(col("target")).alias("b")
    )
    components = materialize(connected_components(edges))
    url = concat(lit("://"), "node")
    blocked_components = (
        _with_matching_rule(
            components.withColumns(
                {"host": extract_host(url), "path": extract_path(url)}
            ),
            rules,
        )
        .filter("blocks")
        .groupBy("component")
        .agg(F.min("node").alias("blocked_alias"))
    )
    return materialize(
        lookup_join(components, blocked_components, "component").select(
            "node", "blocked_alias"
        )
    )


def _extract_attribute(name: str) -> Column:
    value = regexp_extract("tag", rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S*)""", 1)
    return regexp_replace(value, r"""(?s)^(["'])(.*)\1\z""", "$2")


def _resolve_url(base: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base`` (RFC 3986). Return null for schemes such as ``mailto:``."""
    scheme = concat(substring_index(base, "://", 1), lit(":"))
    origin = concat(scheme, lit("//"), extract_host(base))
    path, query_and_fragment = (
        regexp_extract(href, r"(?s)([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = concat(regexp_extract(extract_path(base), r"(?s)^(.*)/", 1), lit("/"))
    absolute_path = when(href.startswith("/"), path).otherwise(concat(base_dir, path))
    return (
        when(
            href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"),
            when(href.rlike("^[^:]*://"), href),
        )
        .when(href.startswith("//"), concat(scheme, href))
        .when(href.startswith("#"), concat(substring_index(base, "#", 1), href))
        .when(href.startswith("?"), concat(origin, extract_path(base), href))
        .otherwise(
            concat(origin, _remove_dot_segments(absolute_path), query_and_fragment)
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        dot_cases = when(segment == "..", parent).when(segment == ".", acc)
        return dot_cases.otherwise(array_append(acc, segment))

    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )

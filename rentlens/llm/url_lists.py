"""Point-in-time matching of page captures against the URL list in effect at fetch time.

The list is a change log of timestamped entries with these columns:

- `pattern`: a host with an optional path, such as ``example.com/forum``. It matches the host, its
  subdomains and all subpaths. Scheme, user, port, query and fragment are ignored, as are the case
  of the host, a trailing dot and repeated slashes.
- `action`: ``block``, ``allow`` (an exception to a broader block), or ``remove``.
- `category`: the reason, passed through to the output.
- `effective_at` and a nullable `expires_at`.

Entries without a host, a known action or `effective_at` are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    array_size,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    lower,
    max_by,
    regexp_extract,
    size,
    split,
    struct,
)

from rentlens.llm.corpus import fingerprint
from rentlens.operators.joins import lookup_join
from rentlens.operators.ordered import ordered
from rentlens.workspace import materialize, stored_result

# In ascending precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)
_INTERVAL_COLUMNS = ("rule", "action", "category", "valid_from", "valid_to")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the intervals during which each `rule` (a normalized pattern) blocks or allows.

    An entry is valid from `valid_from` (inclusive) to `valid_to` (exclusive). `valid_to` is the
    earlier of its expiry and the rule's next entry, or null if neither exists, so a rule's intervals
    never overlap. Among entries with the same timestamp and action, the latest expiry takes precedence.
    """
    labels = _host_labels("pattern")
    segments = _path_segments("pattern")
    valid_entries = entries.select(
        _rule_key(array_join(labels, "."), segments).alias("rule"),
        col("effective_at").alias("valid_from"),
        struct(
            array_position(lit(list(ACTIONS)), col("action")).alias("strength"),
            isnull("expires_at").alias("lasting"),
            *("expires_at", "action", "category"),
        ).alias("entry"),
        array_size(labels).alias("labels"),
    ).where("labels > 0 AND entry.strength > 0 AND valid_from IS NOT NULL")
    deduplicated = valid_entries.groupBy("rule", "valid_from").agg(
        F.max("entry").alias("entry")
    )
    history = ordered(deduplicated, ["rule"], ["valid_from"])
    intervals = history.with_next(col("valid_from"), "replaced_at").rows.selectExpr(
        "rule",
        "entry.*",
        "valid_from",
        "least(entry.expires_at, replaced_at) AS valid_to",
    )
    active = intervals.where(
        "action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)"
    )
    return active.select(*_INTERVAL_COLUMNS)


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each row of `captures` (`page_id`, `url`, `fetched_at`) with a `blocked` flag.

    Of the rules that match the URL and are valid at `fetched_at`, the most specific applies
    (longest host, then longest path), and its `build_validity_intervals` columns are added. If no
    rule matches, as for a null URL or timestamp, those columns are null and the capture is not
    blocked. Duplicate captures are preserved.
    """
    projected = captures.select("page_id", "url", "fetched_at")
    keyed = projected.select("*", fingerprint("url", "fetched_at").alias("capture"))
    joined = lookup_join(
        keyed, _join_intervals_as_of(keyed, entries), "capture", "left"
    )
    return joined.selectExpr(
        *projected.columns, "action <=> 'block' AS blocked", *_INTERVAL_COLUMNS
    )


@stored_result
def _join_intervals_as_of(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """As-of join captures to intervals through one unioned timeline per rule, avoiding a range join."""
    intervals = materialize(build_validity_intervals(entries))
    interval_starts = intervals.select(
        "rule",
        col("valid_from").alias("instant"),
        struct(*_INTERVAL_COLUMNS).alias("interval"),
    )
    events = interval_starts.unionByName(
        _build_candidate_rules(captures, intervals), allowMissingColumns=True
    )
    # Interval rows have a null `capture`, so they sort before captures with the same timestamp.
    timeline = ordered(events, ["rule"], ["instant", "capture"])
    matches = timeline.with_previous(col("interval"), "latest").rows.where(
        "capture IS NOT NULL AND latest IS NOT NULL AND (instant < latest.valid_to) IS NOT FALSE"
    )
    longest_matches = matches.groupBy("capture").agg(
        max_by("latest", "length").alias("deciding")
    )
    return longest_matches.select("capture", "deciding.*")


def _build_candidate_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Generate candidate rules per capture, limited to listed hosts and their maximum path depth."""
    parts = split("rule", "/")
    depths = intervals.groupBy(parts[0].alias("host")).agg(
        F.max(size(parts) - 1).alias("depth")
    )
    hosts = materialize(depths)
    max_labels = hosts.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    parsed = captures.where("fetched_at IS NOT NULL").select(
        "capture",
        col("fetched_at").alias("instant"),
        _host_labels("url").alias("labels"),
        _path_segments("url").alias("steps"),
    )
    suffixes = parsed.where("size(labels) > 0").selectExpr(
        "*", f"explode(sequence(1, least(size(labels), {max_labels}))) AS n_labels"
    )
    host = expr("array_join(slice(labels, -n_labels, n_labels), '.')")
    host_matches = lookup_join(
        suffixes.withColumn("host", host).drop("labels"), hosts, "host"
    )
    prefixes = host_matches.selectExpr(
        "*", "explode(sequence(0, least(size(steps), depth))) AS n_steps"
    )
    rule = _rule_key(col("host"), F.slice("steps", 1, col("n_steps"))).alias("rule")
    specificity = struct("n_labels", "n_steps").alias("length")
    return prefixes.select(rule, "instant", "capture", specificity).distinct()


def _host_labels(url_col: str) -> Column:
    return array_remove(
        split(lower(regexp_extract(url_col, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url_col: str) -> Column:
    return array_remove(split(regexp_extract(url_col, _URL_PATTERN, 2), "/"), "")


def _rule_key(host: Column, segments: Column) -> Column:
    return concat_ws("/", host, segments)

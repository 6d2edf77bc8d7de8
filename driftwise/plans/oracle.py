"""Expected SQL (DuckDB dialect) stating what the jobs return.

Each constant is one query over views named as the tables; the tests run it
with DuckDB and compare it with the Spark job of the same name. The SQL is
written for plainness, not speed: exact cuts come from a running count per
value, classes from a correlated lookup of the bin.
"""

from __future__ import annotations

PANEL_NUMERIC = ["score", "income", "age", "utilization", "days_past_due", "products"]
PANEL_CATEGORICAL = ["segment", "cindcd_region", "cindcd_collateral", "channel"]
PANEL_MONITORED = ["score", "segment", "income", "age", "utilization", "days_past_due", "products",
                   "cindcd_region", "cindcd_collateral", "channel"]
DEV_NUMERIC = ["income", "utilization", "dpd_max_6m", "inquiries_6m", "tenure_months", "payment_ratio",
               "balance_avg_3m", "utilization_lag1", "income_declared", "products", "noise_a", "noise_b",
               "noise_c", "noise_d"]
SCORE_NUMERIC = ["score", "income", "utilization", "inquiries_6m", "tenure_months"]

PANEL = "panel AS (SELECT * FROM feature_panel QUALIFY row_number() OVER (PARTITION BY snapshot_id) = 1)"
EVENTS = (
    "events AS (SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS day, inputs.income AS income, "
    "inputs.utilization AS utilization, inputs.inquiries_6m AS inquiries_6m, "
    "inputs.tenure_months AS tenure_months FROM score_log "
    "QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) = 1)"
)
IN_2022 = "ref_date >= DATE '2022-01-01' AND ref_date < DATE '2023-01-01'"
OCTOBER = "day >= DATE '2024-10-01' AND day < DATE '2024-11-01'"
FIRST_OF_2022_MONTHS = "ref_date IN (" + ", ".join(f"DATE '2022-{m:02d}-01'" for m in range(1, 13)) + ")"


def _edge(x: str) -> str:
    """A bin edge as label text: half up to 2 places on the shortest decimal, Java-style infinities."""
    return (
        f"CASE WHEN {x} = 'inf'::DOUBLE THEN 'Infinity' WHEN {x} = '-inf'::DOUBLE THEN '-Infinity' "
        f"ELSE CAST(CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS VARCHAR) END"
    )


def _splits(source: str, features: list[str], name: str = "splits") -> str:
    """CTEs ``<name>_vals``, ``<name>`` (feature, splits) of exact decile splits of ``source``."""
    vals = " UNION ALL ".join(
        f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM {source}" for f in features
    )
    feats = " UNION ALL ".join(f"SELECT '{f}' AS feature" for f in features)
    return f"""{name}_vals AS (SELECT * FROM ({vals}) WHERE value IS NOT NULL AND NOT isnan(value)),
{name}_ranked AS (SELECT feature, value,
    count(*) OVER (PARTITION BY feature ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
    count(*) OVER (PARTITION BY feature) AS n FROM {name}_vals),
{name}_cuts AS (SELECT r.feature, k.k, min(r.value) AS cut FROM {name}_ranked r, range(1, 10) k(k)
    WHERE r.le * 10 >= k.k * r.n GROUP BY r.feature, k.k),
{name}_inner AS (SELECT feature, list_sort(list_distinct(list(cut))) AS cuts FROM {name}_cuts GROUP BY feature),
{name}_feats AS ({feats}),
{name} AS (SELECT f.feature, ['-inf'::DOUBLE] ||
    CASE WHEN i.cuts IS NULL THEN []::DOUBLE[] WHEN len(i.cuts) = 1 THEN [i.cuts[1] + 0.001] ELSE i.cuts END
    || ['inf'::DOUBLE] AS splits FROM {name}_feats f LEFT JOIN {name}_inner i USING (feature))"""


def _bins(splits: str = "splits", name: str = "bins") -> str:
    """CTE ``<name>`` (feature, bin, lower, upper, class_label) from a splits CTE."""
    return f"""{name}_edges AS (SELECT feature, unnest(splits) AS lower, generate_subscripts(splits, 1) AS pos FROM {splits}),
{name} AS (SELECT a.feature, CAST(a.pos - 1 AS INTEGER) AS bin, a.lower, b.lower AS upper,
    'c' || CAST(a.pos - 1 AS VARCHAR) || ':' || CASE WHEN a.lower = '-inf'::DOUBLE THEN '(' ELSE '[' END
    || {_edge('a.lower')} || ',' || {_edge('b.lower')} || ')' AS class_label
    FROM {name}_edges a JOIN {name}_edges b ON a.feature = b.feature AND b.pos = a.pos + 1)"""


def _numeric_class(feature: str, value: str, bins: str = "bins") -> str:
    v = f"CAST({value} AS DOUBLE)"
    return (
        f"CASE WHEN {v} IS NULL THEN 'Null' WHEN isnan({v}) THEN 'NaN' ELSE "
        f"(SELECT b.class_label FROM {bins} b WHERE b.feature = '{feature}' AND {v} >= b.lower "
        f"AND ({v} < b.upper OR b.upper = 'inf'::DOUBLE)) END"
    )


def _long(source: str, numeric: list[str], categorical: list[str], keys: str, bins: str = "bins") -> str:
    """``keys..., feature, class_label`` rows for every row of ``source`` and feature."""
    parts = []
    for f in numeric:
        parts.append(f"SELECT {keys}, '{f}' AS feature, {_numeric_class(f, f, bins)} AS class_label FROM {source}")
    for f in categorical:
        parts.append(f"SELECT {keys}, '{f}' AS feature, CAST({f} AS VARCHAR) AS class_label FROM {source}")
    return " UNION ALL ".join(parts)


def _share(n: str, total: str) -> str:
    """Half-up ratio to 5 places on the exact rational."""
    return f"CAST(((2 * {n} * 100000 + {total}) // (2 * {total})) AS DOUBLE) / 100000"


def _psi(a: str, e: str) -> str:
    return f"(round(({a} - {e}) * ln(({a} + 1e-10) / ({e} + 1e-10)), 4) + 0.0)"


def _sample(pop: str, n0: str) -> str:
    return f"CAST(ceil({n0} / (1 + ({n0} - 1) / CAST({pop} AS DOUBLE))) AS BIGINT)"


N0_95_5 = "(1.96 ^ 2 * 0.5 * 0.5 / (5.0 / 100) ^ 2)"

_PANEL_BASE = f"""WITH {PANEL},
base AS (SELECT * FROM panel WHERE {IN_2022}),
{_splits('base', PANEL_NUMERIC)},
{_bins()}"""

QUANTILE_SPLITS_EXACT = f"""{_PANEL_BASE}
SELECT feature, splits FROM splits"""

BIN_RANGES = f"""{_PANEL_BASE}
SELECT feature, bin, lower, upper, class_label FROM bins"""

BASELINE_DISTRIBUTION_MONTH = f"""{_PANEL_BASE},
long AS ({_long('base', PANEL_NUMERIC, PANEL_CATEGORICAL, '1 AS one')}),
counts AS (SELECT feature, class_label, count(*) AS n FROM long GROUP BY ALL)
SELECT feature, class_label, n, {_share('n', 'sum(n) OVER (PARTITION BY feature)')} AS share FROM counts"""

BASELINE_DISTRIBUTION_DAY = f"""{_PANEL_BASE},
firsts AS (SELECT * FROM panel WHERE {FIRST_OF_2022_MONTHS}),
long AS ({_long('firsts', PANEL_NUMERIC, PANEL_CATEGORICAL, '1 AS one')}),
counts AS (SELECT feature, class_label, count(*) AS n FROM long GROUP BY ALL)
SELECT feature, class_label, n, {_share('n', 'sum(n) OVER (PARTITION BY feature)')} AS share FROM counts"""

_MONTHLY = f"""{_PANEL_BASE},
months AS (SELECT *, CAST(date_trunc('month', ref_date) AS DATE) AS period FROM panel),
long AS ({_long('months', PANEL_NUMERIC, PANEL_CATEGORICAL, 'period')}),
counts AS (SELECT period, feature, class_label, count(*) AS n FROM long GROUP BY ALL),
current AS (SELECT period, feature, class_label, n,
    {_share('n', 'sum(n) OVER (PARTITION BY period, feature)')} AS share FROM counts),
pooled AS (SELECT feature, class_label, sum(n) AS n FROM counts
    WHERE period >= DATE '2022-01-01' AND period < DATE '2023-01-01' GROUP BY ALL),
baseline AS (SELECT feature, class_label, {_share('n', 'sum(n) OVER (PARTITION BY feature)')} AS share FROM pooled)"""

PERIOD_DISTRIBUTION_MONTH = f"""{_MONTHLY}
SELECT period, feature, class_label, n, share FROM current"""

PERIOD_DISTRIBUTION_GLOBAL = f"""{_MONTHLY}
SELECT period, feature, class_label, n, {_share('n', 'sum(n) OVER (PARTITION BY feature)')} AS share FROM counts"""

PERIOD_DISTRIBUTION_DAY = f"""{_PANEL_BASE},
long AS ({_long('panel', PANEL_NUMERIC, PANEL_CATEGORICAL, 'ref_date AS period')}),
counts AS (SELECT period, feature, class_label, count(*) AS n FROM long GROUP BY ALL)
SELECT period, feature, class_label, n, {_share('n', 'sum(n) OVER (PARTITION BY period, feature)')} AS share
FROM counts"""

PSI_BY_CLASS = f"""{_MONTHLY}
SELECT c.period, c.feature, c.class_label,
    CASE WHEN b.share IS NULL THEN NULL ELSE {_psi('c.share', 'b.share')} END AS psi
FROM current c LEFT JOIN baseline b ON c.feature = b.feature AND c.class_label IS NOT DISTINCT FROM b.class_label"""

PANEL_DRIFT_MONTHLY = f"""{_MONTHLY}
SELECT c.period, c.feature, c.class_label, c.n, c.share, b.share AS baseline_share,
    CASE WHEN b.share IS NULL THEN NULL ELSE {_psi('c.share', 'b.share')} END AS psi
FROM current c LEFT JOIN baseline b ON c.feature = b.feature AND c.class_label IS NOT DISTINCT FROM b.class_label"""

_COMPLETED = f"""{_MONTHLY},
present AS (SELECT DISTINCT period, feature FROM current),
classes AS (SELECT period, feature, class_label FROM current
    UNION SELECT p.period, p.feature, b.class_label FROM present p JOIN baseline b USING (feature)),
terms AS (SELECT k.period, k.feature, k.class_label, coalesce(c.share, 0.0) AS share,
    coalesce(b.share, 0.0) AS baseline_share
    FROM classes k
    LEFT JOIN current c ON c.period = k.period AND c.feature = k.feature AND c.class_label IS NOT DISTINCT FROM k.class_label
    LEFT JOIN baseline b ON b.feature = k.feature AND b.class_label IS NOT DISTINCT FROM k.class_label),
psi AS (SELECT *, {_psi('share', 'baseline_share')} AS psi FROM terms),
totals AS (SELECT period, feature, CAST(round(sum(CAST(psi AS DECIMAL(30,4))), 4) AS DOUBLE) AS psi_total,
    CAST(count(*) AS INTEGER) AS classes FROM psi GROUP BY ALL)"""

PSI_BY_CLASS_SMOOTH = f"""{_COMPLETED}
SELECT period, feature, class_label, share, baseline_share, psi FROM psi"""

PSI_BY_FEATURE = f"""{_COMPLETED}
SELECT period, feature, psi_total, classes FROM totals"""

PANEL_TOP_DRIFT_FEATURES = f"""{_COMPLETED}
SELECT period, CAST(rank AS INTEGER) AS rank, feature, psi_total FROM (
    SELECT *, row_number() OVER (PARTITION BY period ORDER BY psi_total DESC, feature ASC) AS rank FROM totals)
WHERE rank <= 3"""

SAMPLE_SIZE_PANEL_MONTH_SEGMENT = f"""WITH {PANEL}
SELECT CAST(date_trunc('month', ref_date) AS DATE) AS period, segment, count(*) AS population,
    {_sample('count(*)', '(2.576 ^ 2 * 0.5 * 0.5 / (2.5 / 100) ^ 2)')} AS sample_size
FROM panel GROUP BY ALL"""

REGISTRY_SAMPLE_PLAN = f"""SELECT state, segment, count(*) AS population, {_sample('count(*)', N0_95_5)} AS sample_size
FROM customer_registry GROUP BY ALL"""

SAMPLE_SIZE_OVERALL = """SELECT c.confidence, n.population,
    CAST(ceil((c.z ^ 2 * 0.5 * 0.5 / (5.0 / 100) ^ 2) / (1 + ((c.z ^ 2 * 0.5 * 0.5 / (5.0 / 100) ^ 2) - 1)
        / CAST(n.population AS DOUBLE))) AS BIGINT) AS sample_size
FROM (VALUES (90, 1.645), (95, 1.96), (99, 2.576)) c(confidence, z), (SELECT count(*) AS population FROM customer_registry) n"""

SAMPLE_SIZE_DEV_BY_LABEL = f"""SELECT ref_date, target, count(*) AS population, {_sample('count(*)', N0_95_5)} AS sample_size
FROM dev_sample GROUP BY ALL"""

SAMPLE_SIZE_SCORE_LOG_DAILY_CHANNEL = f"""WITH {EVENTS}
SELECT day, channel, count(*) AS population, {_sample('count(*)', N0_95_5)} AS sample_size FROM events GROUP BY ALL"""

QUANTILE_SPLITS_DEV_SAMPLE = f"""WITH {_splits('dev_sample', DEV_NUMERIC)}
SELECT feature, splits FROM splits"""

_DEV_BASE = f"""WITH {_splits('dev_sample', DEV_NUMERIC)},
{_bins()}"""

DEV_SAMPLE_DISTRIBUTION = f"""{_DEV_BASE},
long AS ({_long('dev_sample', DEV_NUMERIC, ['segment', 'cindcd_region'], '1 AS one')}),
counts AS (SELECT feature, class_label, count(*) AS n FROM long GROUP BY ALL)
SELECT feature, class_label, n, {_share('n', 'sum(n) OVER (PARTITION BY feature)')} AS share FROM counts"""

_SCORE_BASE = f"""WITH {EVENTS},
october AS (SELECT * FROM events WHERE {OCTOBER}),
{_splits('october', SCORE_NUMERIC)},
{_bins()}"""

SCORE_LOG_INPUT_SPLITS = f"""{_SCORE_BASE}
SELECT feature, splits FROM splits"""

SCORE_LOG_DAILY_DISTRIBUTION = f"""{_SCORE_BASE},
long AS ({_long('events', ['score'], ['channel', 'decision', 'model_version'], 'day')}),
counts AS (SELECT day, feature, class_label, count(*) AS n FROM long GROUP BY ALL)
SELECT day, feature, class_label, n, {_share('n', 'sum(n) OVER (PARTITION BY day, feature)')} AS share FROM counts"""


def _profile(source: str, period: str, columns: list[tuple[str, str, str]]) -> str:
    """Monthly profile; ``columns`` are (name, text expression, numeric order expression or NULL)."""
    parts = " UNION ALL ".join(
        f"SELECT {period} AS period, '{name}' AS feature, {txt} AS txt, CAST({order} AS DOUBLE) AS ord FROM {source}"
        for name, txt, order in columns
    )
    return f"""long AS ({parts}),
counts AS (SELECT period, feature, txt, any_value(ord) AS ord, count(*) AS n FROM long GROUP BY ALL),
totals AS (SELECT period, feature, sum(n) AS total, sum(CASE WHEN txt IS NULL THEN n ELSE 0 END) AS nulls
    FROM counts GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY period, feature ORDER BY n DESC, ord DESC NULLS LAST, txt DESC) AS r
    FROM counts WHERE txt IS NOT NULL)
SELECT t.period, t.feature, m.txt AS mode_value, CAST(m.n AS DOUBLE) / t.total AS mode_share,
    CAST(t.nulls AS DOUBLE) / t.total * 100 AS null_pct
FROM totals t LEFT JOIN ranked m ON m.period IS NOT DISTINCT FROM t.period AND m.feature = t.feature AND m.r = 1"""


MONTHLY_PROFILE_REGISTRY = "WITH " + _profile(
    "customer_registry",
    "strftime(opened_on, '%Y%m')",
    [
        ("person_type", "person_type", "NULL"),
        ("state", "state", "NULL"),
        ("segment", "segment", "NULL"),
        ("branch_id", "CAST(branch_id AS VARCHAR)", "branch_id"),
        ("status", "status", "NULL"),
    ],
)

def _completion(cur: str, base: str, keys: list[str], group: list[str]) -> str:
    """CTEs completing classes of ``cur`` (keys, group, feature, class_label, share) against ``base``
    (group, feature, class_label, share) and summing terms into ``totals``."""
    k = ", ".join(keys + group)
    on_group = " AND ".join([f"p.{g} IS NOT DISTINCT FROM b.{g}" for g in group] + ["p.feature = b.feature"])
    match_cur = " AND ".join(
        [f"c.{x} IS NOT DISTINCT FROM t.{x}" for x in keys + group] + ["c.feature = t.feature",
         "c.class_label IS NOT DISTINCT FROM t.class_label"])
    match_base = " AND ".join(
        [f"b.{g} IS NOT DISTINCT FROM t.{g}" for g in group] + ["b.feature = t.feature",
         "b.class_label IS NOT DISTINCT FROM t.class_label"])
    pcols = ", ".join(f"p.{x}" for x in keys + group)
    return f"""present AS (SELECT DISTINCT {k}, feature FROM {cur}),
classes AS (SELECT {k}, feature, class_label FROM {cur}
    UNION SELECT {pcols}, p.feature, b.class_label FROM present p JOIN {base} b ON {on_group}),
terms AS (SELECT t.*, coalesce(c.share, 0.0) AS a, coalesce(b.share, 0.0) AS e, coalesce(c.n, 0) AS n
    FROM classes t LEFT JOIN {cur} c ON {match_cur} LEFT JOIN {base} b ON {match_base}),
psi AS (SELECT *, {_psi('a', 'e')} AS psi FROM terms),
totals AS (SELECT {k}, feature, CAST(round(sum(CAST(psi AS DECIMAL(30,4))), 4) AS DOUBLE) AS psi_total
    FROM psi GROUP BY ALL)"""


PSI_MONTH_OVER_MONTH = f"""{_MONTHLY},
pairs AS (SELECT DISTINCT period FROM current
    WHERE CAST(period - INTERVAL 1 MONTH AS DATE) IN (SELECT period FROM current)),
cur AS (SELECT c.* FROM current c JOIN pairs USING (period)),
prev AS (SELECT CAST(period + INTERVAL 1 MONTH AS DATE) AS period, feature, class_label, share FROM current),
classes AS (SELECT period, feature, class_label FROM cur
    UNION SELECT p.period, p.feature, p.class_label FROM prev p JOIN pairs USING (period)),
terms AS (SELECT t.period, t.feature, coalesce(c.share, 0.0) AS a, coalesce(q.share, 0.0) AS e FROM classes t
    LEFT JOIN cur c ON c.period = t.period AND c.feature = t.feature AND c.class_label IS NOT DISTINCT FROM t.class_label
    LEFT JOIN prev q ON q.period = t.period AND q.feature = t.feature AND q.class_label IS NOT DISTINCT FROM t.class_label)
SELECT period, CAST(period - INTERVAL 1 MONTH AS DATE) AS previous_period, feature,
    CAST(round(sum(CAST({_psi('a', 'e')} AS DECIMAL(30,4))), 4) AS DOUBLE) AS psi_total FROM terms GROUP BY ALL"""

PSI_SCORE_BY_SEGMENT = f"""{_PANEL_BASE},
seg AS (SELECT segment, CAST(date_trunc('month', ref_date) AS DATE) AS period,
    {_numeric_class('score', 'score')} AS class_label FROM panel),
counts AS (SELECT segment, period, 'score' AS feature, class_label, count(*) AS n FROM seg GROUP BY ALL),
cur AS (SELECT *, {_share('n', 'sum(n) OVER (PARTITION BY segment, period)')} AS share FROM counts),
pooled AS (SELECT segment, feature, class_label, sum(n) AS n FROM counts
    WHERE period >= DATE '2022-01-01' AND period < DATE '2023-01-01' GROUP BY ALL),
seg_base AS (SELECT segment, feature, class_label, {_share('n', 'sum(n) OVER (PARTITION BY segment)')} AS share FROM pooled),
{_completion('cur', 'seg_base', ['period'], ['segment'])},
sizes AS (SELECT segment, period, sum(n) AS rows FROM counts GROUP BY ALL)
SELECT t.segment, t.period, s.rows, t.psi_total FROM totals t
JOIN sizes s ON s.segment IS NOT DISTINCT FROM t.segment AND s.period = t.period"""

PANEL_DRIFT_GLOBAL_SHARE = f"""WITH {PANEL},
firsts AS (SELECT * FROM panel WHERE {FIRST_OF_2022_MONTHS}),
{_splits('firsts', PANEL_NUMERIC)},
{_bins()},
long AS ({_long('panel', PANEL_NUMERIC, PANEL_CATEGORICAL, 'ref_date AS period')}),
counts AS (SELECT period, feature, class_label, count(*) AS n FROM long GROUP BY ALL),
current AS (SELECT *, {_share('n', 'sum(n) OVER (PARTITION BY feature)')} AS share FROM counts),
pooled AS (SELECT feature, class_label, sum(n) AS n FROM counts WHERE period IN (SELECT DISTINCT ref_date FROM firsts)
    GROUP BY ALL),
baseline AS (SELECT feature, class_label, {_share('n', 'sum(n) OVER (PARTITION BY feature)')} AS share FROM pooled)
SELECT c.period, c.feature, c.class_label, c.n, c.share, b.share AS baseline_share,
    CASE WHEN b.share IS NULL THEN NULL ELSE {_psi('c.share', 'b.share')} END AS psi
FROM current c LEFT JOIN baseline b ON c.feature = b.feature AND c.class_label IS NOT DISTINCT FROM b.class_label"""

_DECILE_VALUES = " UNION ALL ".join(
    f"SELECT CAST(date_trunc('month', ref_date) AS DATE) AS period, '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM panel"
    for f in PANEL_NUMERIC
)
PANEL_MONTHLY_DECILES = f"""WITH {PANEL},
vals AS (SELECT * FROM ({_DECILE_VALUES}) WHERE value IS NOT NULL AND NOT isnan(value)),
ranked AS (SELECT period, feature, value,
    count(*) OVER (PARTITION BY period, feature ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
    count(*) OVER (PARTITION BY period, feature) AS n FROM vals),
cuts AS (SELECT r.period, r.feature, k.k, min(r.value) AS cut FROM ranked r, range(1, 10) k(k)
    WHERE r.le * 10 >= k.k * r.n GROUP BY ALL),
lists AS (SELECT period, feature, list(cut ORDER BY k) AS deciles FROM cuts GROUP BY ALL),
counts AS (SELECT period, feature, count(*) AS n FROM vals GROUP BY ALL),
grid AS (SELECT DISTINCT CAST(date_trunc('month', ref_date) AS DATE) AS period, f.feature FROM panel,
    (SELECT unnest({PANEL_NUMERIC!r}) AS feature) f)
SELECT g.period, g.feature, coalesce(c.n, 0) AS values, coalesce(l.deciles, []::DOUBLE[]) AS deciles
FROM grid g LEFT JOIN counts c USING (period, feature) LEFT JOIN lists l USING (period, feature)"""


def _bucketized(feature: str) -> str:
    """Rows ``snapshot_id, feature, value, bin, class_label`` of one feature over every raw panel row."""
    v = f"CAST(p.{feature} AS DOUBLE)"
    return (
        f"SELECT p.snapshot_id, '{feature}' AS feature, {v} AS value, "
        f"CASE WHEN {v} IS NULL THEN NULL WHEN isnan({v}) THEN CAST(len(s.splits) - 1 AS INTEGER) "
        f"ELSE CAST(len(list_filter(s.splits[2:len(s.splits) - 1], lambda x: x <= {v})) AS INTEGER) END AS bin, "
        f"p.{feature} AS raw FROM feature_panel p, splits s WHERE s.feature = '{feature}'"
    )


BUCKETIZE_PANEL = f"""{_PANEL_BASE},
binned AS ({" UNION ALL ".join(_bucketized(f) for f in PANEL_NUMERIC)})
SELECT r.snapshot_id, r.feature, r.value, r.bin,
    CASE WHEN r.value IS NULL THEN 'Null' WHEN isnan(r.value) THEN 'NaN' ELSE b.class_label END AS class_label
FROM binned r LEFT JOIN bins b ON b.feature = r.feature AND b.bin = r.bin"""

DEV_TO_PANEL_PSI = f"""WITH {PANEL},
{_splits('dev_sample', ['income', 'utilization', 'products'])},
{_bins()},
dev_long AS ({_long('dev_sample', ['income', 'utilization', 'products'], [], '1 AS one')}),
dev_counts AS (SELECT feature, class_label, count(*) AS n FROM dev_long GROUP BY ALL),
base AS (SELECT feature, class_label, {_share('n', 'sum(n) OVER (PARTITION BY feature)')} AS share FROM dev_counts),
months AS (SELECT *, CAST(date_trunc('month', ref_date) AS DATE) AS period FROM panel),
long AS ({_long('months', ['income', 'utilization', 'products'], [], 'period')}),
counts AS (SELECT period, feature, class_label, count(*) AS n FROM long GROUP BY ALL),
cur AS (SELECT *, {_share('n', 'sum(n) OVER (PARTITION BY period, feature)')} AS share FROM counts),
{_completion('cur', 'base', ['period'], [])}
SELECT period, feature, psi_total FROM totals"""

_SCORE_ALL = ["channel", "decision", "model_version"]

SCORE_LOG_INPUTS_PSI_DAILY = f"""{_SCORE_BASE},
long AS ({_long('events', SCORE_NUMERIC, _SCORE_ALL, 'day')}),
counts AS (SELECT day, feature, class_label, count(*) AS n FROM long GROUP BY ALL),
cur AS (SELECT *, {_share('n', 'sum(n) OVER (PARTITION BY day, feature)')} AS share FROM counts),
pooled AS (SELECT feature, class_label, sum(n) AS n FROM counts WHERE {OCTOBER} GROUP BY ALL),
base AS (SELECT feature, class_label, {_share('n', 'sum(n) OVER (PARTITION BY feature)')} AS share FROM pooled),
{_completion('cur', 'base', ['day'], [])}
SELECT day, feature, psi_total FROM totals"""

SCORE_LOG_MODEL_VERSION_PSI = f"""{_SCORE_BASE},
long AS ({_long('events', ['score'], [], 'model_version')}),
counts AS (SELECT model_version, feature, class_label, count(*) AS n FROM long GROUP BY ALL),
cur AS (SELECT *, {_share('n', 'sum(n) OVER (PARTITION BY model_version, feature)')} AS share FROM counts),
oct_long AS ({_long('october', ['score'], [], '1 AS one')}),
oct_counts AS (SELECT feature, class_label, count(*) AS n FROM oct_long GROUP BY ALL),
base AS (SELECT feature, class_label, {_share('n', 'sum(n) OVER (PARTITION BY feature)')} AS share FROM oct_counts),
{_completion('cur', 'base', ['model_version'], [])}
SELECT model_version, class_label, n, a AS share, e AS baseline_share, psi FROM psi"""


ROSTER_STATS = ["hp", "hpperlevel", "mp", "mpperlevel", "movespeed", "armor", "armorperlevel", "spellblock",
                "spellblockperlevel", "attackrange", "hpregen", "hpregenperlevel", "mpregen", "mpregenperlevel", "crit",
                "critperlevel", "attackdamage", "attackdamageperlevel", "attackspeedperlevel", "attackspeed"]
ROSTER_INFO = ["attack", "defense", "magic", "difficulty"]
_ROSTER_RECORD = (
    '{"name": "VARCHAR", "title": "VARCHAR", "info": {'
    + ", ".join(f'"{k}": "INTEGER"' for k in ROSTER_INFO)
    + '}, "stats": {'
    + ", ".join(f'"{k}": "DOUBLE"' for k in ROSTER_STATS)
    + "}}"
)
ROSTER = f"""parsed AS (SELECT *, try_cast(body AS JSON) AS j FROM roster_docs),
usable AS (SELECT * FROM parsed WHERE http_status = 200 AND j IS NOT NULL AND json_type(j, '$.data') = 'OBJECT'),
entries AS (SELECT doc_id, version, locale, fetched_at,
    unnest(map_entries(json_transform(json_extract(j, '$.data'), '"MAP(VARCHAR, JSON)"'))) AS e FROM usable),
typed AS (SELECT doc_id, version, locale, fetched_at, e.key AS char_key, json_transform(e.value, '{_ROSTER_RECORD}') AS r
    FROM entries),
roster AS (SELECT doc_id, version, locale, fetched_at, char_key, r.name AS name, r.title AS title,
    {", ".join(f"r.info.{k} AS {k}" for k in ROSTER_INFO)}, {", ".join(f"r.stats.{k} AS {k}" for k in ROSTER_STATS)},
    r.name || ', ' || r.title AS full_name FROM typed)"""
_RANKED = ["attackdamage", "armor", "hp", "mp"]


def _grown(level: int) -> str:
    return ", ".join(f"{s} + {s}perlevel * {level} AS {s}" for s in _RANKED)


_RANK_ORDER = ", ".join(f"{s} DESC NULLS LAST" for s in _RANKED)

ROSTER_FLATTEN_DOCS = f"""WITH {ROSTER}
SELECT doc_id, version, locale, char_key, name, title, {", ".join(ROSTER_INFO)}, {", ".join(ROSTER_STATS)} FROM roster"""

ROSTER_FULL_NAMES = f"""WITH {ROSTER}
SELECT doc_id, char_key, full_name FROM roster"""

ROSTER_GROWTH_LEVEL10 = f"""WITH {ROSTER}
SELECT doc_id, char_key, full_name, {_grown(10)} FROM roster"""

ROSTER_GROWTH_LEVEL18 = f"""WITH {ROSTER}
SELECT doc_id, char_key, full_name, {_grown(18)} FROM roster"""

ROSTER_TOP10_OVERALL_LEVEL10 = f"""WITH {ROSTER},
grown AS (SELECT doc_id, char_key, full_name, {_grown(10)} FROM roster)
SELECT CAST(row_number() OVER (ORDER BY {_RANK_ORDER}, doc_id, char_key) AS INTEGER) AS rank,
    doc_id, char_key, full_name, {", ".join(_RANKED)}
FROM grown ORDER BY rank LIMIT 10"""

ROSTER_RANKINGS = f"""WITH {ROSTER},
levels AS (SELECT doc_id, 0 AS level, char_key, full_name, {", ".join(_RANKED)} FROM roster
    UNION ALL SELECT doc_id, 10, char_key, full_name, {_grown(10)} FROM roster
    UNION ALL SELECT doc_id, 18, char_key, full_name, {_grown(18)} FROM roster),
ranked AS (SELECT *, row_number() OVER (PARTITION BY doc_id, level ORDER BY {_RANK_ORDER}, char_key) AS rank FROM levels)
SELECT doc_id, CAST(level AS INTEGER) AS level, CAST(rank AS INTEGER) AS rank, char_key, full_name, {", ".join(_RANKED)}
FROM ranked WHERE rank <= 10"""

ROSTER_LEVEL10_SUMMARY = f"""WITH {ROSTER},
grown AS (SELECT doc_id, {_grown(10)} FROM roster)
SELECT doc_id, count(*) AS records, avg(attackdamage) AS avg_attackdamage, max(hp) AS max_hp, max(mp) AS max_mp,
    min(armor) AS min_armor FROM grown GROUP BY doc_id"""

ROSTER_LEVEL10_MP_FILTER = f"""WITH {ROSTER},
grown AS (SELECT doc_id, char_key, full_name, {_grown(10)} FROM roster)
SELECT * FROM grown WHERE mp = 10000"""

ROSTER_LATEST_FETCH = f"""WITH {ROSTER.split("entries AS")[0].rstrip().rstrip(",")}
SELECT version, locale, arg_max(doc_id, (fetched_at, doc_id)) AS doc_id, max(fetched_at) AS fetched_at,
    CAST(len(json_keys(arg_max(j, (fetched_at, doc_id)), '$.data')) AS INTEGER) AS records
FROM usable GROUP BY version, locale"""

ROSTER_SPLIT_STATS = ["hp", "mp", "armor", "attackdamage", "movespeed", "attackrange"]
ROSTER_STAT_SPLITS = f"""WITH {ROSTER},
{_splits('roster', ROSTER_SPLIT_STATS)}
SELECT feature, splits FROM splits"""

ROSTER_MONTHLY_PSI = f"""WITH {ROSTER},
months AS (SELECT *, CAST(date_trunc('month', timezone('UTC', fetched_at)) AS DATE) AS period FROM roster),
base_rows AS (SELECT * FROM months WHERE period >= DATE '2022-01-01' AND period < DATE '2023-01-01'),
{_splits('base_rows', ['attackdamage', 'hp'])},
{_bins()},
long AS ({_long('months', ['attackdamage', 'hp'], [], 'period')}),
counts AS (SELECT period, feature, class_label, count(*) AS n FROM long GROUP BY ALL),
cur AS (SELECT *, {_share('n', 'sum(n) OVER (PARTITION BY period, feature)')} AS share FROM counts),
pooled AS (SELECT feature, class_label, sum(n) AS n FROM counts
    WHERE period >= DATE '2022-01-01' AND period < DATE '2023-01-01' GROUP BY ALL),
roster_base AS (SELECT feature, class_label, {_share('n', 'sum(n) OVER (PARTITION BY feature)')} AS share FROM pooled),
{_completion('cur', 'roster_base', ['period'], [])}
SELECT period, feature, psi_total FROM totals"""


def _dbl_text(x: str) -> str:
    """A double as Spark writes it, for values written without an exponent."""
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN isnan({x}) THEN 'NaN' WHEN {x} = 'inf'::DOUBLE THEN 'Infinity' "
        f"WHEN {x} = '-inf'::DOUBLE THEN '-Infinity' ELSE CAST({x} AS VARCHAR) END"
    )


def _ts_text(x: str) -> str:
    """An instant as UTC text with the fraction of a second, trailing zeros dropped."""
    t = f"CAST(timezone('UTC', {x}) AS VARCHAR)"
    return f"CASE WHEN {t} LIKE '%.%' THEN rtrim(rtrim({t}, '0'), '.') ELSE {t} END"


def _num(c: str) -> tuple[str, str, str]:
    return (c, f"CAST({c} AS VARCHAR)", c)


def _dbl(c: str) -> tuple[str, str, str]:
    return (c, _dbl_text(c), c)


def _txt(c: str) -> tuple[str, str, str]:
    return (c, c, "NULL")


ROSTER_MONTHLY_PROFILE = f"""WITH {ROSTER}, """ + _profile(
    "roster",
    "strftime(timezone('UTC', fetched_at), '%Y%m')",
    [_txt("title"), *[_num(c) for c in ROSTER_INFO], *[_dbl(c) for c in ["hp", "mp", "armor", "attackdamage", "movespeed", "attackrange"]]],
)

PANEL_PROFILE_MONTHLY = f"""WITH {PANEL}, """ + _profile(
    "panel",
    "strftime(ref_date, '%Y%m')",
    [_dbl("score"), _txt("segment"), _num("income"), _num("age"), _dbl("utilization"), _num("days_past_due"),
     _num("products"), _num("cindcd_region"), _num("cindcd_collateral"), _txt("channel")],
)

MONTHLY_PROFILE_ALL_COLUMNS = "WITH " + _profile(
    "feature_panel",
    "strftime(ref_date, '%Y%m')",
    [_num("snapshot_id"), _num("customer_id"), ("loaded_at", _ts_text("loaded_at"), "epoch_us(loaded_at)"),
     _dbl("score"), _txt("segment"), _num("income"), _num("age"), _dbl("utilization"), _num("days_past_due"),
     _num("products"), _num("cindcd_region"), _num("cindcd_collateral"), _txt("channel"), _txt("remarks")],
)

MONTHLY_PROFILE_DEV_SAMPLE = "WITH " + _profile(
    "dev_sample",
    "strftime(ref_date, '%Y%m')",
    [*[_dbl(c) for c in DEV_NUMERIC], _txt("segment"), _num("cindcd_region"), _num("target")],
)

MONTHLY_PROFILE_SCORE_LOG = f"""WITH {EVENTS}, """ + _profile(
    "events",
    "strftime(day, '%Y%m')",
    [_txt("model_version"), _txt("channel"), _dbl("score"), _txt("decision"), _dbl("income"), _dbl("utilization"),
     _num("inquiries_6m"), _num("tenure_months")],
)


PANEL_PSI_ALERTS = f"""{_COMPLETED}
SELECT period, feature, psi_total, CASE WHEN psi_total >= 0.25 THEN 'act' ELSE 'watch' END AS level
FROM totals WHERE psi_total >= 0.1"""

SCORE_LOG_LATE_ARRIVALS = f"""WITH {EVENTS},
delays AS (SELECT day, (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000000.0 AS delay FROM events),
per_day AS (SELECT day, count(*) AS events, count(*) FILTER (WHERE delay > 3600) AS late,
    max(delay) / 3600.0 AS max_delay_hours FROM delays GROUP BY day)
SELECT day, events, late, {_share('late', 'events')} AS late_share, max_delay_hours FROM per_day"""

SCORE_LOG_PANEL_SKEW = f"""WITH {EVENTS},
known AS (SELECT e.event_id, max(struct_pack(r := p.ref_date, l := p.loaded_at, s := p.snapshot_id,
        income := CAST(p.income AS DOUBLE), utilization := p.utilization)) AS k
    FROM events e JOIN feature_panel p ON p.customer_id = e.customer_id AND p.loaded_at <= e.event_ts GROUP BY e.event_id),
sides AS (SELECT e.day, f.feature, k.k IS NOT NULL AS matched,
        CASE f.feature WHEN 'income' THEN e.income ELSE e.utilization END AS a,
        CASE f.feature WHEN 'income' THEN k.k.income ELSE k.k.utilization END AS b
    FROM events e LEFT JOIN known k USING (event_id), (VALUES ('income'), ('utilization')) f(feature))
SELECT day, feature, count(*) AS events, count(*) FILTER (WHERE matched) AS matched,
    count(*) FILTER (WHERE matched AND a IS NULL AND b IS NOT NULL) AS missing_online,
    count(*) FILTER (WHERE matched AND a IS NOT NULL AND b IS NULL) AS missing_offline,
    count(*) FILTER (WHERE matched AND a = b) AS equal_values,
    avg(abs(a - b)) FILTER (WHERE matched AND isfinite(a) AND isfinite(b)) AS mean_abs_diff
FROM sides GROUP BY day, feature"""

_CURRENT = """current AS (SELECT *, CAST(date_trunc('month', ref_date) AS DATE) AS period FROM feature_panel
    QUALIFY row_number() OVER (PARTITION BY customer_id, date_trunc('month', ref_date)
        ORDER BY ref_date DESC, loaded_at DESC, snapshot_id DESC) = 1)"""

PANEL_DEFAULT_BACKTEST = f"""{_PANEL_BASE},
{_CURRENT},
cohorts AS (SELECT customer_id, period, {_numeric_class('score', 'score')} AS class_label FROM current
    WHERE period + INTERVAL 12 MONTH <= (SELECT max(period) FROM current)),
outcomes AS (SELECT c.customer_id, c.period, c.class_label, count(f.period) AS months,
        coalesce(bool_or(f.days_past_due >= 90), false) AS bad
    FROM cohorts c LEFT JOIN current f ON f.customer_id = c.customer_id AND f.period > c.period
        AND f.period <= c.period + INTERVAL 12 MONTH
    GROUP BY ALL)
SELECT period, class_label, count(*) AS customers, count(*) FILTER (WHERE months > 0) AS observed,
    count(*) FILTER (WHERE bad) AS bad, count(*) FILTER (WHERE bad) / nullif(count(*) FILTER (WHERE months > 0), 0) AS bad_rate
FROM outcomes GROUP BY period, class_label"""

_CORRECTED = ["score", "segment", "income", "age", "utilization", "days_past_due", "products", "cindcd_region",
              "cindcd_collateral", "channel", "remarks"]
_VERSION = "struct_pack(" + ", ".join(f"{c} := {{t}}.{c}" for c in _CORRECTED) + ")"
_CHANGED = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _CORRECTED)

PANEL_CORRECTIONS_AUDIT = f"""WITH {PANEL},
pairs AS (SELECT a.snapshot_id AS id, min(struct_pack(at := b.loaded_at, id := b.snapshot_id)) AS n
    FROM panel a JOIN panel b ON a.customer_id = b.customer_id AND a.ref_date = b.ref_date AND b.loaded_at > a.loaded_at
    GROUP BY a.snapshot_id)
SELECT a.snapshot_id, a.customer_id, a.ref_date, a.loaded_at, b.snapshot_id AS corrected_by, b.loaded_at AS corrected_at,
    list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed_fields,
    {_VERSION.format(t='a')} AS before, {_VERSION.format(t='b')} AS after
FROM pairs p JOIN panel a ON a.snapshot_id = p.id JOIN panel b ON b.snapshot_id = p.n.id"""

PANEL_CLASS_MIGRATION = f"""{_PANEL_BASE},
{_CURRENT},
classed AS ({_long('current', PANEL_NUMERIC, PANEL_CATEGORICAL, 'customer_id, period')}),
moves AS (SELECT b.period, b.feature, a.class_label AS from_class, b.class_label AS to_class, count(*) AS customers
    FROM classed a JOIN classed b ON a.customer_id = b.customer_id AND a.feature = b.feature
        AND a.period + INTERVAL 1 MONTH = b.period
    GROUP BY ALL)
SELECT period, feature, from_class, to_class, customers,
    {_share('customers', 'sum(customers) OVER (PARTITION BY period, feature, from_class)')} AS share FROM moves"""

_PAIRS = " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {a} AS x, {b} AS y FROM dev_sample "
    f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL AND NOT isnan({a}) AND NOT isnan({b})"
    for i, a in enumerate(DEV_NUMERIC) for b in DEV_NUMERIC[i + 1:]
)
_ALL_PAIRS = ", ".join(f"('{a}', '{b}')" for i, a in enumerate(DEV_NUMERIC) for b in DEV_NUMERIC[i + 1:])

DEV_CANDIDATE_CORRELATIONS = f"""WITH pairs AS ({_PAIRS}),
ranked AS (SELECT *, rank() OVER (PARTITION BY feature_a, feature_b ORDER BY x)
        + (count(*) OVER (PARTITION BY feature_a, feature_b, x) - 1) / 2 AS rx,
    rank() OVER (PARTITION BY feature_a, feature_b ORDER BY y)
        + (count(*) OVER (PARTITION BY feature_a, feature_b, y) - 1) / 2 AS ry FROM pairs),
found AS (SELECT feature_a, feature_b, count(*) AS n,
    CASE WHEN min(rx) < max(rx) AND min(ry) < max(ry) THEN corr(rx, ry) END AS correlation
    FROM ranked GROUP BY feature_a, feature_b)
SELECT p.a AS feature_a, p.b AS feature_b, coalesce(n, 0) AS n, correlation
FROM (VALUES {_ALL_PAIRS}) p(a, b) LEFT JOIN found ON feature_a = p.a AND feature_b = p.b"""

_STAT_ROWS = " UNION ALL ".join(
    f"SELECT locale, char_key, version, previous_version, '{c}' AS stat, old_{c} AS old_value, {c} AS new_value FROM versions "
    f"WHERE previous_version IS NOT NULL AND old_{c} IS DISTINCT FROM {c}" for c in ROSTER_STATS
)
_OLD_STATS = ", ".join(f"lag({c}) OVER w AS old_{c}" for c in ROSTER_STATS)

ROSTER_RECORD_HISTORY = f"""WITH {ROSTER},
latest AS (SELECT arg_max(doc_id, (fetched_at, doc_id)) AS doc_id FROM usable GROUP BY version, locale),
versions AS (SELECT *, lag(version) OVER w AS previous_version, {_OLD_STATS} FROM roster
    WHERE doc_id IN (SELECT doc_id FROM latest) AND regexp_full_match(version, '[0-9]+(\\.[0-9]+)*')
    WINDOW w AS (PARTITION BY locale, char_key
        ORDER BY list_transform(string_split(version, '.'), lambda x: CAST(x AS HUGEINT)), version))
{_STAT_ROWS}"""


EXPECTED_SQL = {
    "quantile_splits_exact": QUANTILE_SPLITS_EXACT,
    "bin_ranges": BIN_RANGES,
    "baseline_distribution_month": BASELINE_DISTRIBUTION_MONTH,
    "baseline_distribution_day": BASELINE_DISTRIBUTION_DAY,
    "period_distribution_month": PERIOD_DISTRIBUTION_MONTH,
    "period_distribution_day": PERIOD_DISTRIBUTION_DAY,
    "period_distribution_global": PERIOD_DISTRIBUTION_GLOBAL,
    "psi_by_class": PSI_BY_CLASS,
    "psi_by_class_smooth": PSI_BY_CLASS_SMOOTH,
    "psi_by_feature": PSI_BY_FEATURE,
    "panel_top_drift_features": PANEL_TOP_DRIFT_FEATURES,
    "panel_drift_monthly": PANEL_DRIFT_MONTHLY,
    "sample_size_panel_month_segment": SAMPLE_SIZE_PANEL_MONTH_SEGMENT,
    "registry_sample_plan": REGISTRY_SAMPLE_PLAN,
    "sample_size_overall": SAMPLE_SIZE_OVERALL,
    "sample_size_dev_by_label": SAMPLE_SIZE_DEV_BY_LABEL,
    "quantile_splits_dev_sample": QUANTILE_SPLITS_DEV_SAMPLE,
    "dev_sample_distribution": DEV_SAMPLE_DISTRIBUTION,
    "monthly_profile_registry": MONTHLY_PROFILE_REGISTRY,
    "psi_month_over_month": PSI_MONTH_OVER_MONTH,
    "psi_score_by_segment": PSI_SCORE_BY_SEGMENT,
    "panel_drift_global_share": PANEL_DRIFT_GLOBAL_SHARE,
    "panel_monthly_deciles": PANEL_MONTHLY_DECILES,
    "bucketize_panel": BUCKETIZE_PANEL,
    "dev_to_panel_psi": DEV_TO_PANEL_PSI,
    "panel_profile_monthly": PANEL_PROFILE_MONTHLY,
    "monthly_profile_all_columns": MONTHLY_PROFILE_ALL_COLUMNS,
    "monthly_profile_dev_sample": MONTHLY_PROFILE_DEV_SAMPLE,
    "panel_psi_alerts": PANEL_PSI_ALERTS,
    "score_log_panel_skew": SCORE_LOG_PANEL_SKEW,
    "panel_default_backtest": PANEL_DEFAULT_BACKTEST,
    "panel_corrections_audit": PANEL_CORRECTIONS_AUDIT,
    "panel_class_migration": PANEL_CLASS_MIGRATION,
}


def expected_sql() -> dict[str, str]:
    """Query name -> expected SQL, for the jobs whose result the SQL states exactly."""
    return dict(EXPECTED_SQL)

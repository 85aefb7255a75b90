"""Reference SQL (DuckDB dialect) stating what the named analyses return.

Each constant is a complete query over views named like the tables
(``tx_daily``, ``deny_contracts``, ...). The test suite runs them in DuckDB
and compares the results with the Spark analyses of the same name.
"""

# Unfiltered edges, popularity, both cutoffs at 99 and the standard cleaning.
_CLEANING = """
edges AS (
  SELECT from_address, to_address,
         CAST(COALESCE(SUM(tx_count), 0) AS BIGINT) AS interactions_num
  FROM tx_daily
  WHERE from_address IS NOT NULL AND to_address IS NOT NULL
  GROUP BY from_address, to_address
),
popularity AS (
  SELECT to_address, COUNT(*) AS wallets_num FROM edges GROUP BY to_address
),
cutoffs AS (
  SELECT (SELECT quantile_cont(interactions_num, 0.99) FROM edges) AS weight_cutoff,
         (SELECT quantile_cont(wallets_num, 0.99) FROM popularity) AS popularity_cutoff
),
clean AS (
  SELECT e.from_address, e.to_address, e.interactions_num
  FROM edges e JOIN popularity p USING (to_address), cutoffs c
  WHERE e.interactions_num <= c.weight_cutoff
    AND p.wallets_num <= c.popularity_cutoff
    AND e.to_address NOT IN (SELECT entry FROM deny_contracts)
    AND e.from_address <> e.to_address
),
binary_edges AS (SELECT DISTINCT from_address, to_address FROM clean),
norms AS (
  SELECT from_address, COUNT(*) AS contracts_num, SQRT(COUNT(*)) AS norm
  FROM binary_edges GROUP BY from_address
),
common AS (
  SELECT a.from_address AS wallet_1, b.from_address AS wallet_2, COUNT(*) AS common_contracts
  FROM binary_edges a JOIN binary_edges b USING (to_address)
  GROUP BY a.from_address, b.from_address
),
scores AS (
  SELECT c.wallet_1, c.wallet_2, c.common_contracts,
         c.common_contracts / (n1.norm * n2.norm) AS similarity
  FROM common c
  JOIN norms n1 ON n1.from_address = c.wallet_1
  JOIN norms n2 ON n2.from_address = c.wallet_2
)
"""

_WITH = "WITH " + _CLEANING

_SOURCE = "FROM tx_daily\n  WHERE from_address IS NOT NULL AND to_address IS NOT NULL"


def similarity_over(source: str, deny: bool = True) -> str:
    """The standard run's scores over any relation with the transaction columns."""
    sql = _WITH.replace(_SOURCE, f"FROM ({source})\n  WHERE from_address IS NOT NULL AND to_address IS NOT NULL")
    if not deny:
        sql = sql.replace("AND e.to_address NOT IN (SELECT entry FROM deny_contracts)", "")
    return sql + "SELECT wallet_1, wallet_2, similarity FROM scores"

INTERACTION_ROLLUP = _WITH + "SELECT * FROM edges"
EDGE_WEIGHT_PERCENTILE = _WITH + "SELECT weight_cutoff FROM cutoffs"
CONTRACT_POPULARITY = _WITH + "SELECT * FROM popularity"
CONTRACT_POPULARITY_PERCENTILE = _WITH + "SELECT popularity_cutoff FROM cutoffs"
DROP_HEAVY_EDGES = _WITH + "SELECT e.* FROM edges e, cutoffs c WHERE e.interactions_num <= c.weight_cutoff"
CONTRACT_KEEP_SET = (
    _WITH + "SELECT p.to_address FROM popularity p, cutoffs c WHERE p.wallets_num <= c.popularity_cutoff"
)
DROP_POPULAR_CONTRACTS = _WITH + (
    "SELECT e.* FROM edges e JOIN popularity p USING (to_address), cutoffs c "
    "WHERE p.wallets_num <= c.popularity_cutoff"
)
DROP_DENIED_CONTRACTS = _WITH + "SELECT * FROM edges WHERE to_address NOT IN (SELECT entry FROM deny_contracts)"
KEEP_SET_MINUS_DENIED = _WITH + (
    "SELECT p.to_address FROM popularity p, cutoffs c WHERE p.wallets_num <= c.popularity_cutoff "
    "AND p.to_address NOT IN (SELECT entry FROM deny_contracts)"
)
DROP_SELF_LOOPS = _WITH + "SELECT * FROM edges WHERE from_address <> to_address"
CLEAN_EDGES = _WITH + "SELECT * FROM clean"
BINARY_EDGES = _WITH + "SELECT * FROM binary_edges"
WALLET_NORMS = _WITH + "SELECT * FROM norms"
COMMON_CONTRACTS = _WITH + "SELECT * FROM common"
COSINE_SCORES = _WITH + "SELECT * FROM scores"
WALLET_SIMILARITY = _WITH + "SELECT wallet_1, wallet_2, similarity FROM scores"
CONTRACT_SIMILARITY = _WITH + """
, cnorms AS (SELECT to_address, SQRT(COUNT(*)) AS norm FROM binary_edges GROUP BY to_address),
cpairs AS (
  SELECT a.to_address AS contract_1, b.to_address AS contract_2, COUNT(*) AS shared
  FROM binary_edges a JOIN binary_edges b USING (from_address)
  GROUP BY a.to_address, b.to_address
)
SELECT p.contract_1, p.contract_2, p.shared / (n1.norm * n2.norm) AS similarity
FROM cpairs p JOIN cnorms n1 ON n1.to_address = p.contract_1 JOIN cnorms n2 ON n2.to_address = p.contract_2
"""

TOP_CONTRACTS = _WITH + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY wallets_num DESC, to_address) AS INTEGER) AS rank, to_address, wallets_num
FROM popularity ORDER BY wallets_num DESC, to_address LIMIT 10
"""

CLEANING_REPORT = _WITH + """
, flags AS (
  SELECT e.from_address,
         e.interactions_num > c.weight_cutoff AS heavy,
         p.wallets_num > c.popularity_cutoff AS popular,
         e.to_address IN (SELECT entry FROM deny_contracts) AS denied,
         e.from_address = e.to_address AS self_loop
  FROM edges e JOIN popularity p USING (to_address), cutoffs c
)
SELECT CAST(COUNT(*) AS BIGINT) AS edges,
       CAST(COUNT_IF(heavy) AS BIGINT) AS heavy,
       CAST(COUNT_IF(popular) AS BIGINT) AS popular,
       CAST(COUNT_IF(denied) AS BIGINT) AS denied,
       CAST(COUNT_IF(self_loop) AS BIGINT) AS self_loops,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM clean) AS edges_left,
       (SELECT CAST(COUNT(DISTINCT from_address) AS BIGINT) FROM clean) AS wallets_left
FROM flags
"""


def _sweep_row(p: str) -> str:
    return f"""
SELECT CAST({p} AS DOUBLE) AS p,
       (SELECT quantile_cont(interactions_num, {p} / 100) FROM edges) AS weight_cutoff,
       (SELECT quantile_cont(wallets_num, {p} / 100) FROM popularity) AS popularity_cutoff,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM edges
         WHERE interactions_num <= (SELECT quantile_cont(interactions_num, {p} / 100) FROM edges)) AS edges_kept,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM popularity
         WHERE wallets_num <= (SELECT quantile_cont(wallets_num, {p} / 100) FROM popularity)) AS contracts_kept
"""


CUTOFF_SWEEP = _WITH + " UNION ALL ".join(_sweep_row(p) for p in ("50.0", "90.0", "95.0", "99.0", "99.9"))

PAIR_LOAD_BY_CONTRACT = _WITH + """
SELECT to_address, COUNT(*) AS wallets_num, COUNT(*) * COUNT(*) AS pair_rows FROM binary_edges GROUP BY to_address
"""


def _window_sizing(days: int) -> str:
    clean = _CLEANING.replace(
        "FROM tx_daily\n  WHERE from_address IS NOT NULL",
        f"FROM tx_daily\n  WHERE date_ BETWEEN DATE '2024-03-31' - INTERVAL {days - 1} DAY AND DATE '2024-03-31'"
        "\n    AND from_address IS NOT NULL",
    )
    return f"""
SELECT * FROM (WITH {clean}
SELECT CAST({days} AS INTEGER) AS days,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM edges) AS edges,
       (SELECT weight_cutoff FROM cutoffs) AS weight_cutoff,
       (SELECT popularity_cutoff FROM cutoffs) AS popularity_cutoff,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM clean) AS edges_left,
       (SELECT CAST(COUNT(DISTINCT from_address) AS BIGINT) FROM clean) AS wallets_left,
       (SELECT CAST(COALESCE(SUM(k * k), 0) AS BIGINT)
          FROM (SELECT COUNT(*) AS k FROM binary_edges GROUP BY to_address)) AS pair_rows)
"""


WINDOW_LENGTH_SIZING = " UNION ALL ".join(_window_sizing(d) for d in (7, 14, 30, 91))

HEAVY_WALLET_REPORT = _WITH + """
SELECT e.from_address,
       CAST(COUNT_IF(e.interactions_num > c.weight_cutoff) AS BIGINT) AS heavy_edges,
       CAST(COALESCE(SUM(CASE WHEN e.interactions_num > c.weight_cutoff THEN e.interactions_num END), 0) AS BIGINT)
         AS heavy_interactions,
       CAST(COUNT(*) AS BIGINT) AS total_edges
FROM edges e, cutoffs c
GROUP BY e.from_address
HAVING COUNT_IF(e.interactions_num > c.weight_cutoff) > 0
"""

RUN_SUMMARY = _WITH + """
SELECT c.weight_cutoff, c.popularity_cutoff,
       (SELECT CAST(COUNT(DISTINCT from_address) AS BIGINT) FROM clean) AS wallets,
       (SELECT CAST(COUNT(DISTINCT to_address) AS BIGINT) FROM clean) AS contracts,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM scores) AS pairs
FROM cutoffs c
"""

RESULT_WALLETS = _WITH + "SELECT DISTINCT wallet_1 AS wallet FROM scores"

SIMILAR_PAIRS_ABOVE = _WITH + """
SELECT wallet_1, wallet_2, similarity FROM scores WHERE wallet_1 < wallet_2 AND similarity >= 0.5
"""

TOP_SIMILAR_WALLETS = _WITH + """
SELECT wallet_1, CAST(rank AS INTEGER) AS rank, wallet_2, similarity FROM (
  SELECT wallet_1, wallet_2, similarity,
         ROW_NUMBER() OVER (PARTITION BY wallet_1 ORDER BY similarity DESC, wallet_2) AS rank
  FROM scores WHERE wallet_1 <> wallet_2
) WHERE rank <= 10
"""

WALLET_NEIGHBOR_COUNTS = _WITH + """
SELECT wallet_1 AS wallet,
       CAST(COUNT_IF(wallet_1 <> wallet_2) AS BIGINT) AS neighbors,
       CAST(COUNT_IF(wallet_1 <> wallet_2 AND similarity >= 0.5) AS BIGINT) AS strong_neighbors
FROM scores GROUP BY wallet_1
"""

SIMILARITY_HISTOGRAM = _WITH + """
, binned AS (
  SELECT LEAST(CAST(FLOOR(similarity * 10) AS INTEGER), 9) AS bin, COUNT(*) AS pairs
  FROM scores WHERE wallet_1 <> wallet_2 GROUP BY 1
)
SELECT CAST(b.bin AS INTEGER) AS bin, b.bin / 10.0 AS lower, CAST(COALESCE(x.pairs, 0) AS BIGINT) AS pairs
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(10)) b LEFT JOIN binned x USING (bin)
"""

BOT_NEIGHBORS = _WITH + """
SELECT wallet_1 AS bot_wallet, wallet_2 AS wallet, similarity FROM scores
WHERE wallet_1 <> wallet_2 AND similarity >= 0.5
  AND wallet_1 IN (SELECT wallet_address FROM wallet_tags WHERE tag = 'bot')
"""

MONTHLY_SIMILARITY = """
WITH edges AS (
  SELECT strftime(date_, '%Y-%m') AS month, from_address, to_address,
         CAST(COALESCE(SUM(tx_count), 0) AS BIGINT) AS interactions_num
  FROM tx_daily
  WHERE date_ IS NOT NULL AND from_address IS NOT NULL AND to_address IS NOT NULL
  GROUP BY ALL
),
popularity AS (SELECT month, to_address, COUNT(*) AS wallets_num FROM edges GROUP BY ALL),
wc AS (SELECT month, quantile_cont(interactions_num, 0.99) AS c FROM edges GROUP BY month),
pc AS (SELECT month, quantile_cont(wallets_num, 0.99) AS c FROM popularity GROUP BY month),
clean AS (
  SELECT e.month, e.from_address, e.to_address
  FROM edges e JOIN popularity p USING (month, to_address) JOIN wc USING (month) JOIN pc USING (month)
  WHERE e.interactions_num <= wc.c AND p.wallets_num <= pc.c
    AND e.to_address NOT IN (SELECT entry FROM deny_contracts) AND e.from_address <> e.to_address
),
b AS (SELECT DISTINCT month, from_address, to_address FROM clean),
norms AS (SELECT month, from_address, SQRT(COUNT(*)) AS norm FROM b GROUP BY ALL),
common AS (
  SELECT x.month, x.from_address AS wallet_1, y.from_address AS wallet_2, COUNT(*) AS shared
  FROM b x JOIN b y USING (month, to_address) GROUP BY ALL
)
SELECT c.month, c.wallet_1, c.wallet_2, c.shared / (n1.norm * n2.norm) AS similarity
FROM common c
JOIN norms n1 ON n1.month = c.month AND n1.from_address = c.wallet_1
JOIN norms n2 ON n2.month = c.month AND n2.from_address = c.wallet_2
"""

SIMILARITY_DRIFT = f"""
WITH m AS ({MONTHLY_SIMILARITY}),
feb AS (SELECT wallet_1, wallet_2, similarity FROM m WHERE month = '2024-02' AND wallet_1 <> wallet_2),
mar AS (SELECT wallet_1, wallet_2, similarity FROM m WHERE month = '2024-03' AND wallet_1 <> wallet_2)
SELECT COALESCE(feb.wallet_1, mar.wallet_1) AS wallet_1, COALESCE(feb.wallet_2, mar.wallet_2) AS wallet_2,
       feb.similarity AS sim_feb, mar.similarity AS sim_mar,
       COALESCE(mar.similarity, 0) - COALESCE(feb.similarity, 0) AS change
FROM feb FULL OUTER JOIN mar ON feb.wallet_1 = mar.wallet_1 AND feb.wallet_2 = mar.wallet_2
WHERE ABS(COALESCE(mar.similarity, 0) - COALESCE(feb.similarity, 0)) >= 0.25
"""

ADDRESS_QUARANTINE = """
SELECT * FROM (
  SELECT *, CASE
      WHEN from_address IS NULL THEN 'null_from'
      WHEN to_address IS NULL THEN 'null_to'
      WHEN NOT regexp_full_match(from_address, '0x[0-9a-fA-F]{40}') THEN 'bad_from'
      WHEN NOT regexp_full_match(to_address, '0x[0-9a-fA-F]{40}') THEN 'bad_to'
    END AS reason
  FROM tx_daily
) WHERE reason IS NOT NULL
"""

ADDRESS_CASE_CONFLICTS = """
WITH v AS (
  SELECT from_address AS a FROM tx_daily WHERE from_address IS NOT NULL
  UNION ALL SELECT to_address FROM tx_daily WHERE to_address IS NOT NULL
)
SELECT translate(a, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address_lower,
       CAST(COUNT(DISTINCT a) AS BIGINT) AS spellings, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM v GROUP BY 1 HAVING COUNT(DISTINCT a) >= 2
"""

DUPLICATE_ROWS_REPORT = """
SELECT date_, from_address, to_address, tx_count, loaded_at, CAST(COUNT(*) AS BIGINT) AS copies
FROM tx_daily GROUP BY ALL HAVING COUNT(*) >= 2
"""

DEDUP_TRANSACTIONS = "SELECT DISTINCT date_, from_address, to_address, tx_count, loaded_at FROM tx_daily"

LATE_ROWS_REPORT = """
WITH d AS (
  SELECT date_, (epoch_us(loaded_at) - epoch_us(CAST(date_ AS TIMESTAMP))) / 3600000000.0 AS delay
  FROM tx_daily WHERE date_ IS NOT NULL
)
SELECT date_, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT_IF(delay >= 48) AS BIGINT) AS late_rows,
       MAX(delay) AS max_delay_hours
FROM d GROUP BY date_
"""

RECEIPT_DEDUP = "SELECT DISTINCT * FROM receipt_actions"

DAILY_ACTIVITY = """
SELECT date_, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT from_address) AS BIGINT) AS wallets,
       CAST(COUNT(DISTINCT to_address) AS BIGINT) AS contracts,
       CAST(COALESCE(SUM(tx_count), 0) AS BIGINT) AS tx_total
FROM tx_daily WHERE date_ IS NOT NULL GROUP BY date_
"""

WALLET_PROFILE = """
SELECT from_address, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT to_address) AS BIGINT) AS contracts,
       CAST(COALESCE(SUM(tx_count), 0) AS BIGINT) AS tx_total, MIN(date_) AS first_day, MAX(date_) AS last_day,
       CAST(COUNT(DISTINCT date_) AS BIGINT) AS active_days
FROM tx_daily WHERE from_address IS NOT NULL GROUP BY from_address
"""

CONTRACT_PROFILE = """
SELECT to_address, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT from_address) AS BIGINT) AS wallets,
       CAST(COALESCE(SUM(tx_count), 0) AS BIGINT) AS tx_total, MIN(date_) AS first_day, MAX(date_) AS last_day
FROM tx_daily WHERE to_address IS NOT NULL GROUP BY to_address
"""

DAILY_EXPORT_INVENTORY = """
WITH o AS (
  SELECT string_split(path, '/') AS parts, size_bytes FROM bucket_objects
),
f AS (
  SELECT parts[2] AS layout, parts[3] AS day_text,
         (len(parts) = 4 AND NOT starts_with(parts[4], '.') AND NOT starts_with(parts[4], '_')
          AND size_bytes > 0) AS is_data,
         size_bytes
  FROM o
  WHERE len(parts) >= 4 AND parts[1] = 'main_net' AND parts[2] IN ('transactions', 'action_receipt_actions')
),
c AS (
  SELECT layout, day_text, COUNT_IF(is_data) AS data_objects,
         COALESCE(SUM(CASE WHEN is_data THEN size_bytes END), 0) AS data_bytes,
         COUNT_IF(NOT is_data) AS other_objects
  FROM f GROUP BY ALL
),
axis AS (
  SELECT CAST(d AS DATE) AS day, l AS layout, strftime(d, '%Y-%m-%d') AS day_text
  FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) t(d),
       (VALUES ('transactions'), ('action_receipt_actions')) v(l)
)
SELECT a.day, a.layout, CAST(COALESCE(c.data_objects, 0) AS BIGINT) AS data_objects,
       CAST(COALESCE(c.data_bytes, 0) AS BIGINT) AS data_bytes,
       CAST(COALESCE(c.other_objects, 0) AS BIGINT) AS other_objects
FROM axis a LEFT JOIN c USING (layout, day_text)
"""

SCAN_BY_PATH = "SELECT path FROM bucket_objects WHERE contains(path, 'transactions/2024-02-1')"

_WINDOW_DAYS = (
    "(SELECT strftime(d, '%Y-%m-%d') FROM generate_series(TIMESTAMP '2024-03-02', TIMESTAMP '2024-03-31', "
    "INTERVAL 1 DAY) t(d))"
)

SCAN_TRANSACTIONS_BY_DATES = f"""
SELECT path FROM bucket_objects
WHERE len(string_split(path, '_')) >= 2
  AND len(string_split(string_split(path, '_')[2], '/')) >= 3
  AND string_split(string_split(path, '_')[2], '/')[3] IN {_WINDOW_DAYS}
"""

SCAN_ACTIONS_BY_DATES = f"""
SELECT path FROM bucket_objects
WHERE len(string_split(path, '_')) >= 4
  AND len(string_split(string_split(path, '_')[4], '/')) >= 2
  AND string_split(string_split(path, '_')[4], '/')[2] IN {_WINDOW_DAYS}
"""

CUSTOM_SOURCE = """
SELECT CAST(block_time AS DATE) AS date_, predecessor_account AS from_address, receiver_account AS to_address,
       CAST(1 AS BIGINT) AS tx_count
FROM receipt_actions
"""

DATE_WINDOW = "SELECT * FROM tx_daily WHERE date_ BETWEEN DATE '2024-03-02' AND DATE '2024-03-31'"

ADDRESS_DICTIONARIES = _WITH + """
SELECT 'wallet' AS kind, from_address AS address, ROW_NUMBER() OVER (ORDER BY from_address) - 1 AS id
FROM (SELECT DISTINCT from_address FROM binary_edges)
UNION ALL
SELECT 'contract', to_address, ROW_NUMBER() OVER (ORDER BY first_wallet, to_address) - 1
FROM (SELECT to_address, MIN(from_address) AS first_wallet FROM binary_edges GROUP BY to_address)
"""

ENCODE_EDGES = f"""
WITH d AS ({ADDRESS_DICTIONARIES}), {_CLEANING.strip()}
SELECT w.id AS wallet_id, c.id AS contract_id
FROM binary_edges b
JOIN d w ON w.kind = 'wallet' AND w.address = b.from_address
JOIN d c ON c.kind = 'contract' AND c.address = b.to_address
"""

DECODE_PAIRS = COMMON_CONTRACTS

SIMILARITY_COMPONENTS = "WITH RECURSIVE " + _CLEANING + """
, links AS (
  SELECT wallet_1 AS a, wallet_2 AS b FROM scores WHERE wallet_1 <> wallet_2 AND similarity >= 0.5
),
walk AS (
  SELECT wallet_1 AS node, wallet_1 AS reached FROM (SELECT DISTINCT wallet_1 FROM scores)
  UNION
  SELECT w.node, l.b FROM walk w JOIN links l ON l.a = w.reached
)
SELECT node AS wallet, MIN(reached) AS component FROM walk GROUP BY node
"""

CONTRACT_POWER_USERS = """
SELECT to_address, CAST(rank AS INT) AS rank, from_address, tx_total FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY to_address ORDER BY tx_total DESC, from_address) AS rank
  FROM (SELECT to_address, from_address, CAST(COALESCE(SUM(tx_count), 0) AS BIGINT) AS tx_total
        FROM tx_daily
        WHERE date_ BETWEEN DATE '2024-03-02' AND DATE '2024-03-31'
          AND from_address IS NOT NULL AND to_address IS NOT NULL
        GROUP BY ALL))
WHERE rank <= 10
"""

CONTRACT_RECOMMENDATIONS = _WITH + """
SELECT wallet, CAST(rank AS INT) AS rank, contract, score FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY wallet ORDER BY score DESC, contract) AS rank
  FROM (SELECT s.wallet_1 AS wallet, b.to_address AS contract, ROUND(SUM(s.similarity), 9) AS score
        FROM scores s JOIN binary_edges b ON b.from_address = s.wallet_2
        WHERE s.wallet_1 <> b.to_address
          AND NOT EXISTS (SELECT 1 FROM edges e WHERE e.from_address = s.wallet_1 AND e.to_address = b.to_address)
        GROUP BY ALL))
WHERE rank <= 10
"""

DAILY_BATCH_MERGE = """
SELECT date_, from_address, to_address, CAST(COALESCE(SUM(tx_count), 0) AS BIGINT) AS tx_count
FROM (SELECT DISTINCT * FROM tx_daily WHERE date_ IS NOT NULL)
GROUP BY ALL
"""

TOKEN_FLOW_JOB = r"""
WITH calls AS (
  SELECT DISTINCT ON (receipt_id, action_index) *
  FROM receipt_actions
), objects AS (
  SELECT receiver_account AS token, predecessor_account AS sender, CAST(args_json AS JSON) AS args
  FROM calls
  WHERE UPPER(action_kind) = 'FUNCTION_CALL' AND method_name IN ('ft_transfer', 'ft_transfer_call')
    AND CASE WHEN json_valid(args_json) THEN json_type(args_json) = 'OBJECT' ELSE FALSE END
), transfers AS (
  SELECT token, sender, args->>'receiver_id' AS receiver, CAST(args->>'amount' AS DECIMAL(38, 0)) AS amount
  FROM objects
  WHERE json_type(args, 'receiver_id') = 'VARCHAR' AND args->>'receiver_id' <> ''
    AND regexp_full_match(args->>'amount', '[0-9]{1,30}')
)
SELECT token, account, CAST(SUM(sent) AS DECIMAL(38, 0)) AS sent, CAST(SUM(received) AS DECIMAL(38, 0)) AS received
FROM (SELECT token, sender AS account, amount AS sent, 0 AS received FROM transfers
      UNION ALL SELECT token, receiver, 0, amount FROM transfers)
GROUP BY ALL
"""

CONTRACT_RETENTION = """
WITH used AS (
  SELECT DISTINCT to_address, from_address, CAST(date_trunc('week', date_) AS DATE) AS week
  FROM tx_daily WHERE date_ IS NOT NULL AND from_address IS NOT NULL AND to_address IS NOT NULL
), starts AS (
  SELECT *, MIN(week) OVER (PARTITION BY to_address, from_address) AS first_week FROM used
), joiners AS (
  SELECT to_address, first_week, COUNT(DISTINCT from_address) AS joined FROM starts GROUP BY ALL
)
SELECT to_address, first_week, CAST((week - first_week) // 7 AS INT) AS weeks_later, joined, COUNT(*) AS wallets
FROM starts JOIN joiners USING (to_address, first_week) GROUP BY ALL
"""

CONTRACT_JOURNEYS = """
WITH calls AS (
  SELECT DISTINCT ON (receipt_id, action_index) * FROM receipt_actions
), steps AS (
  SELECT predecessor_account AS account, receiver_account AS to_contract, LAG(receiver_account) OVER (
    PARTITION BY predecessor_account ORDER BY block_time, receipt_id, action_index) AS from_contract
  FROM calls WHERE UPPER(action_kind) = 'FUNCTION_CALL'
)
SELECT from_contract, to_contract, COUNT(*) AS moves, COUNT(DISTINCT account) AS accounts
FROM steps WHERE from_contract <> to_contract GROUP BY ALL
"""

FUNDING_ORIGINS = """
WITH RECURSIVE wallets AS (
  SELECT DISTINCT from_address AS wallet FROM tx_daily WHERE from_address IS NOT NULL
), funders AS (
  SELECT to_address AS wallet, MIN({'day': date_, 'sender': from_address}).sender AS funder
  FROM tx_daily WHERE date_ IS NOT NULL AND from_address <> to_address GROUP BY ALL
), links AS (
  SELECT wallet, funder FROM wallets LEFT JOIN funders USING (wallet)
), walk AS (
  SELECT wallet, wallet AS at, 0 AS hops, [wallet] AS path FROM links
  UNION ALL
  SELECT walk.wallet, links.funder, hops + 1, list_append(path, links.funder)
  FROM walk JOIN links ON links.wallet = walk.at
  WHERE links.funder IS NOT NULL AND len(list_distinct(path)) = len(path)
), ends AS (
  SELECT wallet, arg_max(path, hops) AS path FROM walk GROUP BY ALL
), origins AS (
  SELECT wallet, path, CASE WHEN len(list_distinct(path)) = len(path) THEN path[-1]
    ELSE list_min(path[list_position(path, path[-1]):]) END AS origin
  FROM ends
)
SELECT wallet, funder, origin, CAST(list_position(path, origin) - 1 AS INT) AS hops FROM origins JOIN links USING (wallet)
"""

RECOMMENDATION_BACKTEST = """
WITH calls AS (
  SELECT * FROM app_daily WHERE from_address IS NOT NULL AND to_address IS NOT NULL
), edges AS (
  SELECT from_address AS u, to_address AS c, COALESCE(SUM(tx_count), 0) AS n
  FROM calls WHERE date_ < DATE '2024-03-01' GROUP BY ALL
), popular AS (
  SELECT c, COUNT(*) AS wallets FROM edges GROUP BY ALL
), kept AS (
  SELECT u, c FROM edges JOIN popular USING (c)
  WHERE u <> c AND n <= (SELECT quantile_cont(n, 0.99) FROM edges) AND wallets <= (SELECT quantile_cont(wallets, 0.99) FROM popular)
), sizes AS (
  SELECT u, COUNT(*) AS n FROM kept GROUP BY ALL
), scores AS (
  SELECT a.u, b.u AS v, COUNT(*) / (SQRT(MIN(s.n)) * SQRT(MIN(t.n))) AS similarity
  FROM kept a JOIN kept b USING (c) JOIN sizes s ON s.u = a.u JOIN sizes t ON t.u = b.u GROUP BY a.u, b.u
), ranked AS (
  SELECT s.u, k.c, ROW_NUMBER() OVER (PARTITION BY s.u ORDER BY ROUND(SUM(similarity), 9) DESC, k.c) AS place
  FROM scores s JOIN kept k ON k.u = s.v
  WHERE k.c <> s.u AND NOT EXISTS (SELECT 1 FROM edges e WHERE e.u = s.u AND e.c = k.c) GROUP BY s.u, k.c
), sought AS (
  SELECT c, COUNT(*) AS wallets FROM kept GROUP BY ALL
), baseline AS (
  SELECT s.u, p.c, ROW_NUMBER() OVER (PARTITION BY s.u ORDER BY p.wallets DESC, p.c) AS place
  FROM sizes s CROSS JOIN sought p
  WHERE p.c <> s.u AND NOT EXISTS (SELECT 1 FROM edges e WHERE e.u = s.u AND e.c = p.c)
), fresh AS (
  SELECT DISTINCT from_address AS u, to_address AS c FROM calls
  WHERE date_ >= DATE '2024-03-01' AND from_address <> to_address
    AND NOT EXISTS (SELECT 1 FROM edges e WHERE e.u = from_address AND e.c = to_address)
)
SELECT f.u AS wallet, COUNT(*) AS new_contracts, COUNT(r.c) AS hits, COUNT(b.c) AS popular_hits
FROM fresh f JOIN sizes USING (u)
LEFT JOIN ranked r ON r.u = f.u AND r.c = f.c AND r.place <= 10
LEFT JOIN baseline b ON b.u = f.u AND b.c = f.c AND b.place <= 10
GROUP BY f.u
"""

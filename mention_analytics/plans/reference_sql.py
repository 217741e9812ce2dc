"""Reference SQL (DuckDB dialect) stating what each report returns.

The statements read the tables as views named ``drug_dictionary``,
``pubmed_lines``, ``trial_lines``, ``client_tr`` and ``product_nomenclature``.
The test suite runs both and compares the rows.  Fields and tokens follow the
same patterns as in the Spark plans, so tests on hand-worked rows check those.
Lists are sorted so they compare as multisets.
"""

# One raw field after a leading comma, and the parts of a quoted field
# (RE2 syntax; same language as the Spark patterns).
_FIELD_RE = r""",("(?:[^"]|"")*"?[^,]*|[^,]*)"""
_QUOTED_RE = r"""(?s)^"((?:[^"]|"")*)"?(.*)$"""
# Full Unicode upper-casing expands these letters; DuckDB's upper() keeps them.
_EXPAND = "replace(replace(replace(replace(replace(replace(replace(replace({}, 'ß', 'ss'), 'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'st'), 'ﬆ', 'st')"
# Characters Python's str.split() treats as whitespace.
_TOKEN_RE = (
    r"[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)


def _value(i: int) -> str:
    f = f"f[{i}]"
    return (
        f"CASE WHEN starts_with({f}, '\"') THEN replace(regexp_extract({f}, '{_QUOTED_RE}', 1), '\"\"', '\"')"
        f" || regexp_extract({f}, '{_QUOTED_RE}', 2) ELSE {f} END"
    )


def _parsed(table: str, skip_header: bool) -> str:
    where = "WHERE line_number <> 1" if skip_header else ""
    return (
        f"SELECT file_name, line_number, file_time, line, "
        f"regexp_extract_all(',' || line, '{_FIELD_RE}', 1) AS f FROM {table} {where}"
    )


_RECORDS = f"""
pub_parsed AS ({_parsed('pubmed_lines', True)}),
tri_parsed AS ({_parsed('trial_lines', False)}),
pubmed AS (SELECT file_name, line_number, file_time, line, {_value(1)} AS id, {_value(2)} AS title,
                  {_value(3)} AS date, {_value(4)} AS journal FROM pub_parsed WHERE len(f) >= 4),
trials AS (SELECT file_name, line_number, file_time, line, {_value(1)} AS id, {_value(2)} AS scientific_title,
                  {_value(3)} AS date, {_value(4)} AS journal FROM tri_parsed WHERE len(f) >= 4),
records AS (SELECT 'pubmed' AS source, file_name, line_number, file_time, line, id, title, date, journal FROM pubmed
            UNION ALL
            SELECT 'clinical_trials', file_name, line_number, file_time, line, id, scientific_title, date, journal
            FROM trials),
rejected AS (SELECT 'pubmed' AS source, file_name, line_number, line FROM pub_parsed WHERE coalesce(len(f), 0) < 4
             UNION ALL
             SELECT 'clinical_trials', file_name, line_number, line FROM tri_parsed WHERE coalesce(len(f), 0) < 4)"""

_MENTIONS = (
    _RECORDS
    + f""",
tokens AS (SELECT *, unnest(list_distinct(regexp_extract_all(upper({_EXPAND.format('title')}), '{_TOKEN_RE}')))
                  AS token FROM records),
mentions AS (SELECT d.drug, t.source, t.file_name, t.line_number, t.id, t.title, t.date, t.journal
             FROM tokens t JOIN drug_dictionary d ON t.token = d.drug),
pairs AS (SELECT DISTINCT journal, drug FROM mentions)"""
)

_GRAPH = (
    _MENTIONS
    + """,
graph AS (
  SELECT drug,
         coalesce(list_sort(list(struct_pack(title := title, date := date, journal := journal))
                  FILTER (WHERE source = 'pubmed')), []) AS pubmed,
         coalesce(list_sort(list(struct_pack(scientific_title := title, date := date, journal := journal))
                  FILTER (WHERE source = 'clinical_trials')), []) AS clinical_trials,
         list_sort(list(struct_pack(date := date, journal := journal))) AS journals
  FROM mentions GROUP BY drug)"""
)

INGEST_PUBMED_CSV_SQL = f"WITH {_RECORDS} SELECT file_name, line_number, id, title, date, journal FROM pubmed"

INGEST_CLINICAL_TRIALS_CSV_SQL = (
    f"WITH {_RECORDS} SELECT file_name, line_number, id, scientific_title, date, journal FROM trials"
)

REJECT_MALFORMED_ROWS_SQL = f"WITH {_RECORDS} SELECT source, file_name, line_number, line FROM rejected"

COUNT_PARSE_ERRORS_SQL = f"""WITH {_RECORDS}
SELECT s.source, CAST(count(r.source) AS BIGINT) AS num_parse_errors
FROM (VALUES ('pubmed'), ('clinical_trials')) s(source) LEFT JOIN rejected r ON r.source = s.source
GROUP BY s.source"""

LOAD_DRUG_DICTIONARY_SQL = "SELECT atccode, drug FROM drug_dictionary"

TOKENIZE_TITLES_SQL = f"""WITH {_RECORDS}
SELECT file_name, line_number, regexp_extract_all(upper({_EXPAND.format('title')}), '{_TOKEN_RE}') AS tokens
FROM pubmed"""

PUBMED_MENTIONS_SQL = f"""WITH {_MENTIONS}
SELECT drug, file_name, line_number, title, date, journal FROM mentions WHERE source = 'pubmed'"""

CLINICAL_TRIAL_MENTIONS_SQL = f"""WITH {_MENTIONS}
SELECT drug, file_name, line_number, title AS scientific_title, date, journal FROM mentions
WHERE source = 'clinical_trials'"""

DRUG_MENTIONS_FLAT_SQL = f"""WITH {_MENTIONS}
SELECT drug, source, file_name, line_number, id, title, date, journal FROM mentions"""

PROJECT_JOURNAL_REFS_SQL = f"WITH {_MENTIONS} SELECT drug, date, journal FROM mentions WHERE source = 'pubmed'"

UNION_JOURNAL_REFS_SQL = f"WITH {_MENTIONS} SELECT drug, date, journal FROM mentions"

DRUG_MENTION_GRAPH_SQL = f"WITH {_GRAPH} SELECT drug, pubmed, clinical_trials, journals FROM graph"

COGROUP_MENTIONS_BY_DRUG_SQL = f"WITH {_GRAPH} SELECT drug, pubmed, clinical_trials FROM graph"

COGROUP_JOURNALS_BY_DRUG_SQL = f"WITH {_GRAPH} SELECT drug, journals FROM graph"

UNMENTIONED_DRUGS_SQL = f"""WITH {_MENTIONS}
SELECT atccode, drug FROM drug_dictionary d
WHERE d.drug IS NULL OR d.drug NOT IN (SELECT drug FROM mentions)"""

EXPLODE_JOURNAL_DRUG_PAIRS_SQL = f"WITH {_MENTIONS} SELECT journal, drug FROM mentions"

DISTINCT_JOURNAL_DRUG_PAIRS_SQL = f"WITH {_MENTIONS} SELECT journal, drug FROM pairs"

GROUP_DRUGS_BY_JOURNAL_SQL = f"WITH {_MENTIONS} SELECT journal, list_sort(list(drug)) AS drugs FROM pairs GROUP BY journal"

COUNT_DRUGS_BY_JOURNAL_SQL = f"WITH {_MENTIONS} SELECT journal, count(*) AS n_drugs FROM pairs GROUP BY journal"

TOP_JOURNAL_SQL = f"""WITH {_MENTIONS}
SELECT journal FROM (SELECT journal, count(*) AS n FROM pairs GROUP BY journal)
ORDER BY n DESC, journal LIMIT 1"""

BIGGEST_JOURNAL_FROM_MENTIONS_SQL = f"""WITH {_MENTIONS}
SELECT journal, count(*) AS n_drugs FROM pairs GROUP BY journal ORDER BY n_drugs DESC, journal LIMIT 1"""

JOURNAL_DRUG_RANKING_SQL = f"""WITH {_MENTIONS},
per_journal AS (SELECT journal, count(DISTINCT drug) AS n_drugs, count(*) AS n_mentions FROM mentions GROUP BY journal)
SELECT journal, n_drugs, n_mentions, CAST(rank() OVER (ORDER BY n_drugs DESC) AS INTEGER) AS rank
FROM per_journal"""

DRUG_JOURNAL_MENTION_COUNTS_SQL = f"""WITH {_MENTIONS}
SELECT drug, journal, count(*) FILTER (WHERE source = 'pubmed') AS n_pubmed,
       count(*) FILTER (WHERE source = 'clinical_trials') AS n_clinical_trials
FROM mentions GROUP BY drug, journal"""

DRUG_COOCCURRENCE_SQL = f"""WITH {_MENTIONS},
pub_drugs AS (SELECT DISTINCT source, file_name, line_number, drug FROM mentions)
SELECT a.drug AS drug_a, b.drug AS drug_b, count(*) AS n_publications
FROM pub_drugs a JOIN pub_drugs b
  ON a.source = b.source AND a.file_name = b.file_name AND a.line_number = b.line_number AND a.drug < b.drug
GROUP BY a.drug, b.drug"""

DRUG_JOURNAL_JACCARD_SQL = f"""WITH {_MENTIONS},
sizes AS (SELECT drug, count(*) AS n FROM pairs GROUP BY drug),
shared AS (SELECT a.drug AS drug_a, b.drug AS drug_b, count(*) AS n_shared
           FROM pairs a JOIN pairs b ON a.journal = b.journal AND a.drug < b.drug GROUP BY a.drug, b.drug)
SELECT drug_a, drug_b, n_shared, n_shared / (sa.n + sb.n - n_shared) AS jaccard
FROM shared JOIN sizes sa ON sa.drug = drug_a JOIN sizes sb ON sb.drug = drug_b"""

_PUB_DATE = """CASE
  WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE)
  WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(date, '[0-9]{1,2} (January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{4}')
    THEN CAST(try_strptime(date, '%d %B %Y') AS DATE)
END"""

NORMALIZE_PUBLICATION_DATES_SQL = f"""WITH {_RECORDS}
SELECT source, file_name, line_number, date, {_PUB_DATE} AS pub_date FROM records"""

LATE_PUBLICATION_RECORDS_SQL = f"""WITH {_RECORDS},
dated AS (SELECT source, file_name, line_number, {_PUB_DATE} AS pub_date,
                 CAST(timezone('UTC', file_time) AS DATE) AS delivered FROM records)
SELECT source, file_name, line_number, pub_date, CAST(delivered - pub_date AS INTEGER) AS lag_days
FROM dated WHERE pub_date IS NOT NULL AND delivered - pub_date > 365"""

REPEATED_PUBLICATION_RECORDS_SQL = f"""WITH {_RECORDS}
SELECT source, line, count(*) AS n_copies, count(DISTINCT file_name) AS n_files, min(file_time) AS first_file_time
FROM records GROUP BY source, line HAVING count(*) >= 2"""

DRUG_MENTIONS_BY_MONTH_SQL = f"""WITH {_MENTIONS}
SELECT drug, CAST(date_trunc('month', {_PUB_DATE}) AS DATE) AS month,
       count(*) FILTER (WHERE source = 'pubmed') AS n_pubmed,
       count(*) FILTER (WHERE source = 'clinical_trials') AS n_clinical_trials
FROM mentions GROUP BY ALL"""

# ---------------------------------------------------------------- sales

_DAY = "CAST(strptime(tr_date, '%d/%m/%y') AS DATE)"
_AMOUNT = "CAST(prod_price * prod_qty AS DECIMAL(29,2))"
_IN_2019 = f"tr_date IS NOT NULL AND {_DAY} BETWEEN DATE '2019-01-01' AND DATE '2019-12-31'"
_JOINED_2019 = f"""joined AS (
  SELECT t.*, p.product_type FROM client_tr t JOIN product_nomenclature p ON t.prop_id = p.product_id
  WHERE {_IN_2019})"""
_BY_CLIENT_TYPE = (
    _JOINED_2019
    + f""",
by_client_type AS (SELECT client_id, product_type AS ptype, CAST(sum({_AMOUNT}) AS DECIMAL(38,2)) AS ventes
                   FROM joined GROUP BY client_id, product_type),
deco AS (SELECT client_id, ventes FROM by_client_type WHERE ptype = 'deco'),
meuble AS (SELECT client_id, ventes FROM by_client_type WHERE ptype = 'meuble')"""
)

PARSE_TRANSACTION_DATES_SQL = f"SELECT tr_date, {_DAY} AS day FROM client_tr"

FORMAT_REPORT_DATES_SQL = f"""SELECT tr_date, {_DAY} AS day, strftime({_DAY}, '%d/%m/%Y') AS label
FROM (SELECT DISTINCT tr_date FROM client_tr WHERE tr_date IS NOT NULL)"""

SORT_BY_PARSED_DATE_SQL = f"""SELECT tr_date, {_DAY} AS day
FROM (SELECT DISTINCT tr_date FROM client_tr WHERE tr_date IS NOT NULL) ORDER BY day"""

LINE_AMOUNT_SQL = f"SELECT prod_price, prod_qty, {_AMOUNT} AS amount FROM client_tr"

FILTER_DATE_RANGE_SQL = f"SELECT tr_date, client_id, prop_id, prod_price, prod_qty FROM client_tr WHERE {_IN_2019}"

JOIN_TRANSACTIONS_PRODUCTS_SQL = """SELECT t.tr_date, t.client_id, t.prop_id, t.prod_price, t.prod_qty, p.product_type
FROM client_tr t JOIN product_nomenclature p ON t.prop_id = p.product_id"""

SUM_SALES_BY_DAY_SQL = f"""SELECT tr_date, CAST(sum({_AMOUNT}) AS DECIMAL(38,2)) AS ventes
FROM client_tr GROUP BY tr_date"""

SUM_SALES_BY_CLIENT_TYPE_SQL = f"WITH {_BY_CLIENT_TYPE} SELECT client_id, ptype, ventes FROM by_client_type"

FILTER_PRODUCT_TYPE_SQL = f"WITH {_BY_CLIENT_TYPE} SELECT client_id, ventes FROM meuble"

FULL_JOIN_CATEGORY_SALES_SQL = f"""WITH {_BY_CLIENT_TYPE}
SELECT d.client_id AS deco_client_id, d.ventes AS deco_ventes, m.client_id AS meuble_client_id,
       m.ventes AS meuble_ventes
FROM deco d FULL OUTER JOIN meuble m ON d.client_id = m.client_id"""

# Clients without an id are not one client: each category keeps a row of its own.
CLIENT_CATEGORY_SALES_SQL = f"""WITH {_JOINED_2019}
SELECT client_id,
       CAST(coalesce(sum(CASE product_type WHEN 'deco' THEN {_AMOUNT} END), 0) AS DECIMAL(38,2)) AS ventes_deco,
       CAST(coalesce(sum(CASE product_type WHEN 'meuble' THEN {_AMOUNT} END), 0) AS DECIMAL(38,2)) AS ventes_meuble
FROM joined WHERE product_type IN ('deco', 'meuble')
GROUP BY client_id, CASE WHEN client_id IS NULL THEN product_type END"""

FILL_MISSING_SALES_SQL = CLIENT_CATEGORY_SALES_SQL

DAILY_REVENUE_SQL = f"""SELECT strftime({_DAY}, '%d/%m/%Y') AS "DATE",
       CAST(sum({_AMOUNT}) AS DECIMAL(38,2)) AS "VENTES"
FROM client_tr WHERE {_IN_2019}
GROUP BY tr_date ORDER BY {_DAY}"""

CLIENT_REVENUE_SQL = f"""SELECT client_id, CAST(sum({_AMOUNT}) AS DECIMAL(38,2)) AS ventes, count(*) AS n_lines
FROM client_tr WHERE {_IN_2019} GROUP BY client_id"""

PRODUCT_TYPE_REVENUE_SQL = f"""WITH {_JOINED_2019}
SELECT product_type, CAST(sum({_AMOUNT}) AS DECIMAL(38,2)) AS ventes, count(DISTINCT client_id) AS n_clients
FROM joined GROUP BY product_type"""

DAILY_REVENUE_BY_PRODUCT_TYPE_SQL = f"""WITH {_JOINED_2019}
SELECT {_DAY} AS day, product_type, CAST(sum({_AMOUNT}) AS DECIMAL(38,2)) AS ventes
FROM joined GROUP BY ALL"""

UNKNOWN_PRODUCT_SALES_SQL = f"""SELECT prop_id, count(*) AS n_lines, CAST(sum({_AMOUNT}) AS DECIMAL(38,2)) AS ventes
FROM client_tr WHERE prop_id IS NOT NULL
  AND prop_id NOT IN (SELECT product_id FROM product_nomenclature)
GROUP BY prop_id"""

REPEATED_TRANSACTION_LINES_SQL = """SELECT tr_date, client_id, prop_id, prod_price, prod_qty, count(*) AS n_copies
FROM client_tr GROUP BY ALL HAVING count(*) >= 2"""

CONFLICTING_PRODUCT_TYPES_SQL = """SELECT product_id, count(*) AS n_rows,
       coalesce(list_sort(list(DISTINCT product_type) FILTER (WHERE product_type IS NOT NULL)), []) AS types,
       count(DISTINCT coalesce(product_type, chr(0) || 'null')) > 1 AS conflicting
FROM product_nomenclature GROUP BY product_id HAVING count(*) >= 2"""

# ---------------------------------------------------------------- jobs whose result equals a batch report

PUBLICATION_INGEST_SQL = f"WITH {_RECORDS} SELECT source, file_name, line_number, id, title, date, journal FROM records"

SHAPE_DRUG_RECORD_SQL = DRUG_MENTION_GRAPH_SQL
SINK_GRAPH_JSONL_SQL = DRUG_MENTION_GRAPH_SQL
INCREMENTAL_MENTION_GRAPH_SQL = DRUG_MENTION_GRAPH_SQL
STREAMING_MENTION_GRAPH_SQL = DRUG_MENTION_GRAPH_SQL
BIGGEST_JOURNAL_SQL = TOP_JOURNAL_SQL
SINK_TEXT_SQL = f"SELECT journal AS value FROM ({TOP_JOURNAL_SQL})"
STREAMING_DAILY_REVENUE_SQL = DAILY_REVENUE_SQL
STREAMING_PARSE_ERROR_COUNTS_SQL = COUNT_PARSE_ERRORS_SQL

# ---------------------------------------------------------------- trend reports

DRUG_FIRST_MENTION_SQL = f"""WITH {_MENTIONS}
SELECT drug, source, min({_PUB_DATE}) AS first_pub_date, max({_PUB_DATE}) AS last_pub_date, count(*) AS n_mentions
FROM mentions GROUP BY drug, source"""

JOURNAL_MONTHLY_DRUG_COUNTS_SQL = f"""WITH {_MENTIONS}
SELECT journal, CAST(date_trunc('month', {_PUB_DATE}) AS DATE) AS month, count(DISTINCT drug) AS n_drugs,
       count(*) AS n_mentions
FROM mentions GROUP BY ALL"""

CLIENT_MONTHLY_CATEGORY_SALES_SQL = f"""WITH {_JOINED_2019},
chosen AS (SELECT *, CAST(date_trunc('month', {_DAY}) AS DATE) AS month FROM joined
           WHERE product_type IN ('deco', 'meuble'))
SELECT client_id, month,
       coalesce(sum({_AMOUNT}) FILTER (WHERE product_type = 'deco'), 0)::DECIMAL(38,2) AS ventes_deco,
       coalesce(sum({_AMOUNT}) FILTER (WHERE product_type = 'meuble'), 0)::DECIMAL(38,2) AS ventes_meuble
FROM chosen
GROUP BY client_id, CASE WHEN client_id IS NULL THEN product_type END, month"""

JOURNAL_NAME_VARIANTS_SQL = f"""WITH {_MENTIONS},
keyed AS (SELECT lower(trim(regexp_replace(journal, '(\\\\x[0-9A-Fa-f]{{2}})+$', ''))) AS normalized, journal
          FROM mentions)
SELECT normalized, list_sort(list(DISTINCT journal)) AS variants, count(*) AS n_mentions
FROM keyed GROUP BY normalized HAVING count(DISTINCT journal) >= 2"""

CLIENT_RETURN_RATE_SQL = f"""SELECT client_id, count(*) AS n_lines, count(*) FILTER (WHERE prod_qty < 0) AS n_returns,
       (count(*) FILTER (WHERE prod_qty < 0)) / count(*) AS return_share,
       coalesce(sum(-{_AMOUNT}) FILTER (WHERE prod_qty < 0), 0)::DECIMAL(38,2) AS returned
FROM client_tr WHERE {_IN_2019} GROUP BY client_id"""

# ---------------------------------------------------------------- publications and purchases

CURRENT_PUBLICATIONS_SQL = f"""WITH {_RECORDS},
keyed AS (SELECT *, CASE WHEN id = '' THEN file_name || ':' || line_number END AS own FROM records WHERE line_number <> 1),
ranked AS (SELECT *, count(*) OVER same AS n_records, min(file_time) OVER same AS first_file_time,
                  row_number() OVER (PARTITION BY source, id, own ORDER BY file_time DESC, file_name DESC, line_number DESC) AS place
           FROM keyed WINDOW same AS (PARTITION BY source, id, own))
SELECT source, file_name, line_number, id, title, date, journal, n_records, first_file_time FROM ranked WHERE place = 1"""

DRUG_WORD_ASSOCIATIONS_SQL = f"""WITH {_MENTIONS},
words AS (SELECT source, file_name, line_number, token AS word FROM tokens),
drugs AS (SELECT DISTINCT source, file_name, line_number, drug FROM mentions),
n_word AS (SELECT word, count(*) AS n_word FROM words GROUP BY word),
n_drug AS (SELECT drug, count(*) AS n_drug FROM drugs GROUP BY drug),
n_both AS (SELECT drug, word, count(*) AS n_both FROM drugs JOIN words USING (source, file_name, line_number)
           WHERE word <> drug GROUP BY drug, word)
SELECT drug, word, n_both, n_drug, n_word, n_both::DOUBLE * (SELECT count(*) FROM records) / (n_drug::DOUBLE * n_word) AS lift
FROM n_both JOIN n_drug USING (drug) JOIN n_word USING (word)"""

# Padding both sides with spaces turns "its words stand next to each other" into a substring search.
MISSED_DRUG_MENTIONS_SQL = f"""WITH {_MENTIONS},
names AS (SELECT drug AS spelling, array_to_string(regexp_extract_all(upper({_EXPAND.format('drug')}), '[\\p{{L}}\\p{{N}}]+'), ' ') AS name
          FROM drug_dictionary),
titles AS (SELECT source, file_name, line_number, title,
                  ' ' || array_to_string(regexp_extract_all(upper({_EXPAND.format('title')}), '[\\p{{L}}\\p{{N}}]+'), ' ') || ' ' AS words
           FROM records)
SELECT source, file_name, line_number, name AS drug, title
FROM titles JOIN (SELECT DISTINCT name FROM names WHERE name <> '') n ON contains(words, ' ' || name || ' ')
WHERE NOT EXISTS (SELECT 1 FROM mentions m JOIN names s ON s.spelling = m.drug
                  WHERE m.source = titles.source AND m.file_name = titles.file_name AND m.line_number = titles.line_number AND s.name = n.name)"""

CLIENT_RETENTION_COHORTS_SQL = f"""WITH
months AS (SELECT DISTINCT client_id, CAST(date_trunc('month', {_DAY}) AS DATE) AS month FROM client_tr
           WHERE prod_qty > 0 AND client_id IS NOT NULL AND tr_date IS NOT NULL),
placed AS (SELECT client_id, month, min(month) OVER (PARTITION BY client_id) AS cohort FROM months)
SELECT cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS n_clients
FROM placed GROUP BY ALL"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH
baskets AS (SELECT DISTINCT client_id, {_DAY} AS day, prop_id FROM client_tr
            WHERE prod_qty > 0 AND client_id IS NOT NULL AND prop_id IS NOT NULL AND tr_date IS NOT NULL),
sizes AS (SELECT prop_id, count(*) AS n FROM baskets GROUP BY prop_id),
pairs AS (SELECT a.prop_id AS product_a, b.prop_id AS product_b, count(*) AS n_baskets
          FROM baskets a JOIN baskets b ON a.client_id = b.client_id AND a.day = b.day AND a.prop_id < b.prop_id
          GROUP BY a.prop_id, b.prop_id HAVING count(*) >= 5)
SELECT product_a, product_b, n_baskets,
       n_baskets::DOUBLE * (SELECT count(DISTINCT (client_id, day)) FROM baskets) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN sizes a ON a.prop_id = product_a JOIN sizes b ON b.prop_id = product_b"""

RETURNED_PURCHASES_SQL = f"""WITH
bought AS (SELECT DISTINCT client_id, prop_id, {_DAY} AS purchase_day FROM client_tr WHERE prod_qty > 0 AND tr_date IS NOT NULL),
returned AS (SELECT {_DAY} AS day, client_id, prop_id, prod_qty FROM client_tr WHERE prod_qty < 0)
SELECT day, r.client_id, r.prop_id, prod_qty, purchase_day, CAST(day - purchase_day AS INTEGER) AS days_kept
FROM returned r ASOF LEFT JOIN bought b ON r.client_id = b.client_id AND r.prop_id = b.prop_id AND r.day >= b.purchase_day"""

SALES_LEDGER_SQL = f"""SELECT {_DAY} AS day, client_id, prop_id, prod_price, prod_qty, {_AMOUNT} AS amount
FROM client_tr WHERE tr_date IS NOT NULL AND prod_price IS NOT NULL AND prod_qty IS NOT NULL"""

TRIAL_PHASE_MENTIONS_SQL = f"""WITH {_MENTIONS},
opened AS (SELECT drug, regexp_replace(regexp_extract(upper(title), '{_TOKEN_RE}'), '^[^A-Z]+|[^A-Z]+$', '', 'g') AS word
           FROM mentions WHERE source = 'clinical_trials')
SELECT drug, CASE word WHEN 'PHASE' THEN 'Phase' WHEN 'RANDOMIZED' THEN 'Randomized' WHEN 'OPEN-LABEL' THEN 'Open-label' END AS design,
       count(*) AS n_mentions
FROM opened GROUP BY ALL"""

# One edit leaves the first or the last two characters of words of four or more as they are.
MISSPELLED_DRUG_MENTIONS_SQL = f"""WITH {_RECORDS},
names AS (SELECT DISTINCT regexp_extract_all(upper({_EXPAND.format('drug')}), '[\\p{{L}}\\p{{N}}]+') AS words FROM drug_dictionary),
known AS (SELECT DISTINCT unnest(words) AS word FROM names),
drugs AS (SELECT words[1] AS drug FROM names WHERE len(words) = 1 AND length(words[1]) >= 5),
titled AS (SELECT source, file_name, line_number, title,
                  unnest(list_distinct(regexp_extract_all(upper({_EXPAND.format('title')}), '[\\p{{L}}\\p{{N}}]+'))) AS word FROM records),
words AS (SELECT DISTINCT word FROM titled WHERE word NOT IN (SELECT word FROM known)),
near AS (SELECT word, drug FROM words JOIN drugs ON left(word, 2) = left(drug, 2) AND abs(length(word) - length(drug)) <= 1
         UNION SELECT word, drug FROM words JOIN drugs ON right(word, 2) = right(drug, 2) AND abs(length(word) - length(drug)) <= 1),
places AS (SELECT word, drug, unnest(range(0, length(drug) + 1)) AS i FROM near),
errors AS (SELECT DISTINCT word, drug FROM places WHERE left(word, i) = left(drug, i) AND (
    substr(word, i + 1) = substr(drug, i + 2) OR substr(word, i + 2) = substr(drug, i + 1) OR substr(word, i + 2) = substr(drug, i + 2)
    OR (substr(word, i + 1, 1) = substr(drug, i + 2, 1) AND substr(word, i + 2, 1) = substr(drug, i + 1, 1) AND substr(word, i + 3) = substr(drug, i + 3))))
SELECT source, file_name, line_number, word, drug, title FROM titled JOIN errors USING (word)"""

RETURNED_QUANTITIES_SQL = f"""WITH
days AS (SELECT client_id, prop_id, {_DAY} AS day, coalesce(sum(prod_qty) FILTER (WHERE prod_qty > 0), 0) AS bought,
                coalesce(sum(-prod_qty) FILTER (WHERE prod_qty < 0), 0) AS returned FROM client_tr GROUP BY ALL),
known AS (SELECT *, sum(bought) OVER upto AS n_in, sum(returned) OVER upto AS n_out FROM days
          WHERE client_id IS NOT NULL AND prop_id IS NOT NULL AND day IS NOT NULL WINDOW upto AS (PARTITION BY client_id, prop_id ORDER BY day)),
lacking AS (SELECT *, greatest(0, max(n_out - n_in) OVER (PARTITION BY client_id, prop_id ORDER BY day)) AS lack FROM known),
numbered AS (SELECT *, lack - lag(lack, 1, 0) OVER (PARTITION BY client_id, prop_id ORDER BY day) AS alone FROM lacking),
taken AS (SELECT client_id, prop_id, day, n_out - lack - (returned - alone) AS lo, n_out - lack AS hi FROM numbered WHERE returned > alone)
SELECT t.client_id, t.prop_id, t.day AS return_day, b.day AS purchase_day,
       CAST(least(t.hi, b.n_in) - greatest(t.lo, b.n_in - b.bought) AS BIGINT) AS n_units
FROM taken t JOIN numbered b ON t.client_id = b.client_id AND t.prop_id = b.prop_id AND b.n_in - b.bought < t.hi AND t.lo < b.n_in AND b.bought > 0
UNION ALL SELECT client_id, prop_id, day, NULL, CAST(alone AS BIGINT) FROM numbered WHERE alone > 0
UNION ALL SELECT client_id, prop_id, day, NULL, CAST(returned AS BIGINT) FROM days
          WHERE returned > 0 AND (client_id IS NULL OR prop_id IS NULL OR day IS NULL)"""

STREAMING_FIRST_MENTIONS_SQL = f"""WITH {_MENTIONS},
times AS (SELECT DISTINCT d.drug, t.file_time FROM tokens t JOIN drug_dictionary d ON t.token = d.drug),
gaps AS (SELECT drug, file_time AS reported_time, lag(file_time) OVER (PARTITION BY drug ORDER BY file_time) AS previous_time FROM times)
SELECT * FROM gaps WHERE previous_time IS NULL OR reported_time > previous_time + INTERVAL 2160 HOURS"""

CATEGORY_REVENUE_CHECK_SQL = f"""WITH
categories AS (SELECT unnest(['meuble', 'deco', 'luminaire', 'textile', 'rangement', 'jardin', NULL]) AS category),
sold AS (SELECT prop_id, {_AMOUNT} AS amount FROM client_tr WHERE {_IN_2019}),
named AS (SELECT product_id, min(c.category) AS category FROM product_nomenclature p
          JOIN categories c ON starts_with(lower(strip_accents(ltrim(p.product_type))), c.category)
          GROUP BY product_id HAVING count(DISTINCT c.category) = 1),
reported AS (SELECT p.product_type AS category, sum(amount) AS v FROM sold JOIN product_nomenclature p ON prop_id = product_id GROUP BY ALL),
corrected AS (SELECT n.category, sum(amount) AS v FROM sold LEFT JOIN named n ON prop_id = product_id GROUP BY ALL)
SELECT c.category, CAST(coalesce(r.v, 0) AS DECIMAL(38,2)) AS ventes_reported, CAST(coalesce(k.v, 0) AS DECIMAL(38,2)) AS ventes_corrected
FROM categories c LEFT JOIN reported r ON c.category = r.category LEFT JOIN corrected k ON c.category IS NOT DISTINCT FROM k.category"""

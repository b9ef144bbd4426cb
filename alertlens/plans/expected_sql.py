"""DuckDB SQL stating the expected results of the jobs that SQL can express.

Each constant is a complete query over the landed tables registered as
views under their own names (alert_wire, gazetteer, labelled_alerts,
watchlist, index_snapshot, search_pages). The test suite runs them with
DuckDB and compares them with the Spark jobs. Shared steps are spelled once
as common table expressions below.
"""

from __future__ import annotations

# ASCII white space, as in alertlens.functions.text.
_WS = r"[ \t\n\x0B\f\r]"

# Decoded alert-topic records: fields are null unless the value is valid
# UTF-8 holding one JSON object.
_RECORDS = r"""
rec AS (
  SELECT "partition" AS p, "offset" AS o, "timestamp" AS ts, value, try(decode(value)) AS s
  FROM alert_wire WHERE topic = 'incident_alerts'
),
parsed AS (
  SELECT p, o, ts, value, s,
         CASE WHEN s IS NOT NULL AND json_valid(s) THEN json_type(s) = 'OBJECT' ELSE false END AS ok
  FROM rec
),
fields AS (
  SELECT p, o, ts, value, ok,
         CASE WHEN ok THEN json_extract_string(s, '$.id') END AS id,
         CASE WHEN ok THEN json_extract_string(s, '$.created_at') END AS created_at,
         CASE WHEN ok THEN json_extract_string(s, '$.text') END AS text,
         CASE WHEN ok THEN json_extract_string(s, '$.author') END AS author,
         CASE WHEN ok THEN json_extract_string(s, '$.lang') END AS lang
  FROM parsed
)"""

# One alert per id from its earliest record (ties: partition, offset).
_ALERTS = _RECORDS + r""",
valid AS (SELECT * FROM fields WHERE id IS NOT NULL AND text IS NOT NULL),
alerts AS (
  SELECT id, created_at, text, author, lang, ts AS first_seen, copies FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts, p, o) AS rn,
           count(*) OVER (PARTITION BY id) AS copies
    FROM valid) WHERE rn = 1
)"""

# created_at parsed as ISO-8601 UTC; anything else null.
_PARSE_TS = (r"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?Z') "
             r"THEN try_cast(replace(replace({c}, 'T', ' '), 'Z', '+00') AS TIMESTAMPTZ) END")


def _ts(col: str) -> str:
    return _PARSE_TS.format(c=col)


_TIMED = _ALERTS + f""",
timed AS (SELECT *, {_ts('created_at')} AS created_at_ts FROM alerts),
timed_ok AS (SELECT * FROM timed WHERE created_at_ts IS NOT NULL)"""

_LINES = "list_filter(string_split({t}, chr(10)), lambda x: x <> '')"
_N_LINES = "len(" + _LINES + ")"


def _place(t: str) -> str:
    n = _N_LINES.format(t=t)
    return f"CASE WHEN {n} > 1 THEN string_split({t}, chr(10))[1] ELSE '' END"


def _body(t: str) -> str:
    n = _N_LINES.format(t=t)
    return f"CASE WHEN {n} > 1 THEN string_split({t}, chr(10))[2] ELSE {t} END"


def _key(c: str) -> str:
    return f"trim(regexp_replace(lower({c}), '{_WS}+', ' ', 'g'), ' ')"


_GAZ_KEYS = f"""
gaz AS (
  SELECT {_key('place')} AS place_key, count(*) AS n_rows, count(DISTINCT (lat, lng)) AS n_coords,
         min(lat) AS mlat, min(lng) AS mlng
  FROM gazetteer WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY 1
),
gkeys AS (
  SELECT place_key, CASE WHEN n_coords = 1 THEN mlat END AS lat, CASE WHEN n_coords = 1 THEN mlng END AS lng,
         n_rows, n_coords, n_coords > 1 AS ambiguous FROM gaz
)"""

_LOCATED = _ALERTS + "," + _GAZ_KEYS + f""",
split AS (SELECT *, {_place('text')} AS location, {_body('text')} AS Tweet FROM alerts),
located AS (
  SELECT s.*, {_key('s.location')} AS place_key, g.lat, g.lng, g.lat IS NOT NULL AS matched,
         coalesce(g.ambiguous, false) AS ambiguous
  FROM split s LEFT JOIN gkeys g ON g.place_key = {_key('s.location')} AND g.place_key <> ''
)"""

_COMPACT = r"""
compact AS (
  SELECT id, created_at, lat, lng, Tweet, geo, prediction, indexed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY indexed_at DESC) AS rn FROM index_snapshot)
  WHERE rn = 1
)"""

_LINK = r"https?://[^ \t\n\x0B\f\r]+"
_EMOJI = r"[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{FE0F}\x{200D}]"
_TAG = r"</?[A-Za-z!][^>]*>"
_ENTITY = r"&#?\w+;"
_MENTION = r"(^|[ \t\n\x0B\f\r])[@#]\w+"


def _blank(c: str, pattern: str) -> str:
    return f"regexp_replace({c}, '{pattern}', ' ', 'g')"


def _collapse(c: str) -> str:
    return f"trim(regexp_replace({c}, '{_WS}+', ' ', 'g'), ' ')"


def _clean(c: str) -> str:
    return _collapse(_blank(_blank(_blank(_blank(_blank(c, _LINK), _TAG), _ENTITY), _MENTION), _EMOJI))


DEDUPE_ALERTS = "WITH " + _ALERTS + """
SELECT id, created_at, text, author, lang, first_seen, copies FROM alerts"""

ALERT_FLATTEN = "WITH " + _RECORDS + """
SELECT p AS "partition", o AS "offset", id, created_at, text FROM fields"""

JSON_DECODE = "WITH " + _RECORDS + """
SELECT p AS "partition", o AS "offset", NOT ok AS corrupt, id, created_at, text, author, lang FROM fields"""

BATCH_ROW_COUNT = "WITH " + _RECORDS + """,
valid AS (SELECT id FROM fields WHERE id IS NOT NULL AND text IS NOT NULL),
per_topic AS (SELECT topic, count(*) AS n_records FROM alert_wire GROUP BY topic)
SELECT t.topic, t.n_records,
       CASE WHEN t.topic = 'incident_alerts' THEN (SELECT count(*) FROM valid) ELSE 0 END AS n_valid,
       CASE WHEN t.topic = 'incident_alerts' THEN (SELECT count(DISTINCT id) FROM valid) ELSE 0 END AS n_ids
FROM per_topic t"""

DELIVERY_REPEATS = "WITH " + _ALERTS + """
SELECT copies, count(*) AS n_alerts, copies * count(*) AS n_records FROM alerts GROUP BY copies"""

WIRE_OFFSET_RANGES = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS n_offsets,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing,
       count(*) - count(DISTINCT "offset") AS n_repeated,
       max("timestamp") AS last_timestamp
FROM alert_wire GROUP BY topic, "partition\""""

LINE_COUNT = "WITH " + _ALERTS + f"""
SELECT id, CAST({_N_LINES.format(t='text')} AS INTEGER) AS n_lines FROM alerts"""

SPLIT_PLACE_BODY = "WITH " + _ALERTS + f"""
SELECT id, {_place('text')} AS location, {_body('text')} AS Tweet FROM alerts WHERE text IS NOT NULL"""

PARSE_CREATED_AT = "WITH " + _ALERTS + f"""
SELECT id, created_at, {_ts('created_at')} AS created_at_ts FROM alerts"""

ACCOUNT_ACTIVITY = "WITH " + _TIMED + """
SELECT author, CAST(timezone('UTC', created_at_ts) AS DATE) AS day, count(*) AS n FROM timed_ok GROUP BY 1, 2"""

ARRIVAL_LAG_STATS = "WITH " + _TIMED + """,
lags AS (SELECT CAST(timezone('UTC', created_at_ts) AS DATE) AS day,
                (epoch_us(first_seen) - epoch_us(created_at_ts)) / 1000000.0 AS lag FROM timed_ok)
SELECT day, count(*) AS n, count(*) FILTER (WHERE lag > 3600) AS n_late,
       avg(lag) AS mean_lag, max(lag) AS max_lag, min(lag) AS min_lag FROM lags GROUP BY day"""

PREVIEW_ROWS = "WITH " + _ALERTS + """
SELECT id, created_at, text FROM alerts WHERE regexp_full_match(id, '[0-9]+')
ORDER BY CAST(id AS DECIMAL(38, 0)), id LIMIT 20"""

LATEST_ALERTS = "WITH " + _TIMED + """,
top AS (SELECT id, created_at_ts, text FROM timed_ok WHERE regexp_full_match(id, '[0-9]+')
        ORDER BY created_at_ts DESC, CAST(id AS DECIMAL(38, 0)) DESC, id DESC LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY created_at_ts DESC, CAST(id AS DECIMAL(38, 0)) DESC, id DESC) AS INTEGER) AS rank,
       id, created_at_ts, text FROM top"""

LATEST_ALERTS_PER_ACCOUNT = "WITH " + _TIMED + """,
ranked AS (SELECT author, id, created_at_ts,
                  row_number() OVER (PARTITION BY author ORDER BY created_at_ts DESC,
                                     CAST(id AS DECIMAL(38, 0)) DESC, id DESC) AS rn
           FROM timed_ok WHERE author IS NOT NULL AND regexp_full_match(id, '[0-9]+'))
SELECT author, CAST(rn AS INTEGER) AS rank, id, created_at_ts FROM ranked WHERE rn <= 10"""

DROP_RETWEETS = "WITH " + _ALERTS + r"""
SELECT id, text FROM alerts WHERE NOT coalesce(regexp_matches(text, '^RT @\w'), false)"""

DROP_MENTIONS_HASHTAGS = "WITH " + _ALERTS + f"""
SELECT id, text FROM alerts WHERE NOT coalesce(regexp_matches(text, '{_MENTION}'), false)"""

DROP_HANDLE_ONLY = "WITH " + _ALERTS + f"""
SELECT id, text FROM alerts WHERE NOT coalesce(regexp_matches(text, '^{_WS}*(@\\w+{_WS}*)+$'), false)"""

STRIP_LINKS = "WITH " + _ALERTS + f"""
SELECT id, {_collapse(_blank(_body('text'), _LINK))} AS body FROM alerts"""

STRIP_EMOJIS = "WITH " + _ALERTS + f"""
SELECT id, {_collapse(_blank(_body('text'), _EMOJI))} AS body FROM alerts"""

STRIP_TAGS = "WITH " + _ALERTS + f"""
SELECT id, {_collapse(_blank(_blank(_blank(_body('text'), _TAG), _ENTITY), _MENTION))} AS body FROM alerts"""

CLEAN_ALERT_TEXT = "WITH " + _ALERTS + f""",
kept AS (SELECT * FROM alerts
         WHERE NOT coalesce(regexp_matches(text, '^RT @\\w'), false)
           AND NOT coalesce(regexp_matches(text, '^{_WS}*(@\\w+{_WS}*)+$'), false)),
cleaned AS (SELECT id, {_place('text')} AS location, {_clean(_body('text'))} AS body FROM kept)
SELECT id, location, body FROM cleaned WHERE body <> ''"""

AUTHOR_FILTER = "WITH " + _ALERTS + """,
watched AS (SELECT DISTINCT lower(regexp_replace(trim(account, ' '), '^@', '')) AS k FROM watchlist WHERE active)
SELECT id, author FROM alerts WHERE lower(regexp_replace(trim(author, ' '), '^@', '')) IN (SELECT k FROM watched)"""

GAZETTEER_NORMALISE = "WITH " + _GAZ_KEYS + """
SELECT place_key, lat, lng, n_rows, n_coords, ambiguous FROM gkeys"""

GEOCODE_JOIN = "WITH " + _LOCATED + """
SELECT id, location, place_key, lat, lng, matched FROM located"""

COORDINATE_DEFAULT = "WITH " + _LOCATED + """
SELECT id, coalesce(lat, 0.0) AS lat, coalesce(lng, 0.0) AS lng, matched AS geocoded FROM located"""

GEO_POINT = "WITH " + _LOCATED + """
SELECT id, [CAST(coalesce(lng, 0.0) AS FLOAT), CAST(coalesce(lat, 0.0) AS FLOAT)] AS geo FROM located"""

ATTACH_ENRICHMENT = "WITH " + _LOCATED + """
SELECT id, created_at, text, coalesce(lat, 0.0) AS lat, coalesce(lng, 0.0) AS lng, Tweet
FROM located WHERE text IS NOT NULL"""

TOP_PLACES = "WITH " + _LOCATED + """,
counts AS (SELECT place_key, count(*) AS n, bool_or(matched) AS matched FROM located
           WHERE place_key <> '' GROUP BY place_key),
top AS (SELECT * FROM counts ORDER BY n DESC, place_key LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY n DESC, place_key) AS INTEGER) AS rank, place_key, n, matched FROM top"""

GEOCODE_MATCH_RATE = "WITH " + _LOCATED + """
SELECT count(*) AS n_alerts, count(*) FILTER (WHERE place_key <> '') AS n_with_place,
       count(*) FILTER (WHERE matched) AS n_matched,
       count(*) FILTER (WHERE place_key <> '' AND ambiguous) AS n_ambiguous,
       CASE WHEN count(*) FILTER (WHERE place_key <> '') > 0
            THEN (count(*) FILTER (WHERE matched)) / (count(*) FILTER (WHERE place_key <> ''))::DOUBLE END AS match_rate
FROM located"""

UNMATCHED_PLACES = "WITH " + _LOCATED + """
SELECT place_key, count(*) AS n, bool_or(ambiguous) AS ambiguous, min(location) AS example
FROM located WHERE place_key <> '' AND NOT matched GROUP BY place_key"""

LABEL_DECODE = """
SELECT Columnid, sentiment,
       CASE sentiment WHEN 0 THEN 'fires' WHEN 1 THEN 'robbery' WHEN 2 THEN 'accident' ELSE 'crime' END AS class_name
FROM labelled_alerts"""

LABEL_BALANCE = r"""
WITH t AS (
  SELECT sentiment, Tweet,
         regexp_replace(lower(trim(type_incident, ' ')), 's$', '') AS typed,
         CASE sentiment WHEN 0 THEN 'fire' WHEN 1 THEN 'robbery' WHEN 2 THEN 'accident' WHEN 3 THEN 'crime' END AS expected
  FROM labelled_alerts)
SELECT sentiment, count(*) AS n, count(*) FILTER (WHERE Tweet IS NULL) AS n_no_text,
       count(*) FILTER (WHERE typed = expected) AS n_agree,
       count(*) / (SELECT count(*) FROM labelled_alerts)::DOUBLE AS share
FROM t GROUP BY sentiment"""

CLEAN_TRAINING_SET = f"""
WITH d AS (SELECT DISTINCT * FROM labelled_alerts),
u AS (SELECT Columnid, {_clean('Tweet')} AS body, sentiment FROM d
      WHERE Tweet IS NOT NULL AND sentiment BETWEEN 0 AND 3)
SELECT Columnid, body, sentiment FROM u WHERE body <> ''"""

INDEX_SNAPSHOT_COMPACT = "WITH " + _COMPACT + """
SELECT * FROM compact"""

GEO_HEATMAP = "WITH " + _COMPACT + """
SELECT CAST(floor(lat * 16) AS BIGINT) AS cell_lat, CAST(floor(lng * 16) AS BIGINT) AS cell_lng, prediction,
       count(*) AS n
FROM compact WHERE NOT (lat = 0 AND lng = 0) GROUP BY 1, 2, 3"""

INCIDENT_COUNTS = "WITH " + _COMPACT + """
SELECT make_timestamptz(CAST(floor(epoch_us(created_at) / 3600000000.0) AS BIGINT) * 3600000000) AS bucket_start,
       prediction, count(*) AS n
FROM compact GROUP BY 1, 2"""

CELL_CLASS_SHARE = "WITH " + _COMPACT + """,
heat AS (SELECT CAST(floor(lat * 16) AS BIGINT) AS cell_lat, CAST(floor(lng * 16) AS BIGINT) AS cell_lng,
                prediction, count(*) AS n
         FROM compact WHERE NOT (lat = 0 AND lng = 0) GROUP BY 1, 2, 3)
SELECT cell_lat, cell_lng, prediction, n, sum(n) OVER (PARTITION BY cell_lat, cell_lng)::BIGINT AS total,
       n / (sum(n) OVER (PARTITION BY cell_lat, cell_lng))::DOUBLE AS share
FROM heat"""

HOURLY_CLASS_PROFILE = "WITH " + _COMPACT + """,
c AS (SELECT CAST(hour(timezone('UTC', created_at)) AS INTEGER) AS hour, prediction, count(*) AS n
      FROM compact GROUP BY 1, 2)
SELECT hour, prediction, n, n / (sum(n) OVER (PARTITION BY prediction))::DOUBLE AS share FROM c"""

SEARCH_PAGE_SCAN = """
WITH items AS (
  SELECT poll_id, fetched_at, query, unnest(data) AS item, unnest(range(len(data))) AS pos
  FROM search_pages WHERE data IS NOT NULL AND len(data) > 0)
SELECT poll_id, CAST(pos AS INTEGER) AS position, fetched_at, query,
       item.id AS id, item.created_at AS created_at, item.text AS text, item.author AS author, item.lang AS lang
FROM items"""

PAGE_OVERLAP = """
WITH polls AS (
  SELECT poll_id, query, fetched_at, len(data) AS n_items,
         lag(poll_id) OVER (PARTITION BY query ORDER BY fetched_at, poll_id) AS prev_poll_id
  FROM search_pages WHERE data IS NOT NULL AND len(data) > 0),
items AS (
  SELECT p.poll_id, p.query, p.fetched_at, unnest(s.data).id AS id
  FROM polls p JOIN search_pages s ON s.poll_id = p.poll_id),
firsts AS (
  SELECT query, id, arg_min(poll_id, (fetched_at, poll_id)) AS first_poll FROM items
  WHERE id IS NOT NULL GROUP BY query, id),
new_counts AS (
  SELECT i.poll_id, count(*) FILTER (WHERE i.id IS NULL OR f.first_poll = i.poll_id) AS n_new
  FROM items i LEFT JOIN firsts f ON f.query = i.query AND f.id = i.id GROUP BY i.poll_id),
shared AS (
  SELECT DISTINCT p.poll_id FROM polls p
  JOIN items a ON a.poll_id = p.poll_id
  JOIN items b ON b.poll_id = p.prev_poll_id AND b.id = a.id)
SELECT p.poll_id, p.query, CAST(p.n_items AS INTEGER) AS n_items, CAST(coalesce(n.n_new, 0) AS INTEGER) AS n_new,
       (p.prev_poll_id IS NOT NULL AND p.n_items = 100 AND s.poll_id IS NULL) AS possible_gap
FROM polls p LEFT JOIN new_counts n ON n.poll_id = p.poll_id LEFT JOIN shared s ON s.poll_id = p.poll_id"""

INCIDENT_BURSTS = "WITH " + _COMPACT + """,
docs AS (
  SELECT CAST(floor(lat * 16) AS BIGINT) AS cell_lat, CAST(floor(lng * 16) AS BIGINT) AS cell_lng,
         created_at, prediction
  FROM compact WHERE NOT (lat = 0 AND lng = 0)),
marked AS (
  SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
                   OR created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM docs WINDOW w AS (PARTITION BY cell_lat, cell_lng ORDER BY created_at)),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY cell_lat, cell_lng ORDER BY created_at
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM marked),
class_counts AS (
  SELECT cell_lat, cell_lng, run, prediction, count(*) AS k FROM runs GROUP BY ALL),
top AS (
  SELECT cell_lat, cell_lng, run, arg_min(prediction, (-k, prediction)) AS top_class,
         count(*) AS n_classes FROM class_counts GROUP BY ALL)
SELECT r.cell_lat, r.cell_lng, min(r.created_at) AS burst_start, max(r.created_at) AS burst_end,
       count(*) AS n, any_value(t.n_classes) AS n_classes, any_value(t.top_class) AS top_class
FROM runs r JOIN top t USING (cell_lat, cell_lng, run)
GROUP BY r.cell_lat, r.cell_lng, r.run HAVING count(*) >= 3"""

# The 181 standard English stop words of Spark ML's StopWordsRemover, in its order.
ENGLISH_STOP_WORDS = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers
herself it its itself they them their theirs themselves what which who whom this that these those am is
are was were be been being have has had having do does did doing a an the and but if or because as until
while of at by for with about against between into through during before after above below to from up
down in out on off over under again further then once here there when where why how all any both each few
more most other some such no nor not only own same so than too very s t can will just don should now i'll
you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're
they're i've we've you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't
won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's
there's what's when's where's who's why's would
""".split()

_SW = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def _java_tokens(t: str) -> str:
    """Lower-cased text split at each white-space character, trailing empty
    tokens dropped, an empty text giving one empty token (the ML tokenizer)."""
    parts = f"regexp_split_to_array(lower({t}), '{_WS}')"
    keep = (f"len({parts}) - coalesce(list_position(list_reverse(list_transform({parts}, lambda x: x <> '')), true), "
            f"len({parts}) + 1) + 1")
    return f"CASE WHEN {t} = '' THEN [''] ELSE list_slice({parts}, 1, {keep}) END"


_PER_COLUMNID = """
per_id AS (SELECT Columnid, any_value(Tweet) AS Tweet FROM labelled_alerts WHERE Tweet IS NOT NULL GROUP BY Columnid)"""

TOKENIZE = "WITH " + _PER_COLUMNID + f""",
toks AS (SELECT Columnid, {_java_tokens('Tweet')} AS t FROM per_id)
SELECT Columnid, CAST(unnest(range(len(t))) AS INTEGER) AS position, unnest(t) AS token FROM toks"""

REMOVE_STOP_WORDS = "WITH " + _PER_COLUMNID + f""",
toks AS (SELECT Columnid, list_filter({_java_tokens('Tweet')}, lambda x: NOT list_contains({_SW}, x)) AS t FROM per_id)
SELECT Columnid, CAST(unnest(range(len(t))) AS INTEGER) AS position, unnest(t) AS token FROM toks"""

CLASS_TOP_TERMS = f"""
WITH u AS (SELECT sentiment, {_java_tokens('Tweet')} AS t FROM labelled_alerts
           WHERE Tweet IS NOT NULL AND sentiment BETWEEN 0 AND 3),
terms AS (SELECT sentiment, unnest(t) AS term FROM u),
counts AS (SELECT sentiment, term, count(*) AS n FROM terms
           WHERE term <> '' AND NOT list_contains({_SW}, term) GROUP BY sentiment, term),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, term) AS rk FROM counts)
SELECT sentiment, CAST(rk AS INTEGER) AS rank, term, n FROM ranked WHERE rk <= 10"""

ENGLISH_ONLY = "WITH " + _ALERTS + f""",
tok AS (SELECT id, lang, list_filter(regexp_split_to_array(lower(text), '{_WS}+'), lambda x: x <> '') AS t FROM alerts),
scored AS (
  SELECT id, lang, t,
         CASE WHEN lang IS NULL OR lang = 'und' THEN
              CASE WHEN len(t) > 0 THEN len(list_filter(t, lambda x: list_contains({_SW}, x))) / len(t)::DOUBLE END
         END AS english_share
  FROM tok)
SELECT id, lang, english_share FROM scored
WHERE CASE WHEN lang IS NOT NULL AND lang <> 'und' THEN lang = 'en' ELSE coalesce(english_share >= 0.1, false) END"""

# MurmurHash3 (x86, 32-bit, seed 42) of a token's UTF-8 bytes, as the hashing
# stage uses it, spelled in SQL over unsigned 64-bit arithmetic modulo 2^32.
_M32 = "4294967296"


def _mul(a: str, c: int) -> str:
    return f"(({a}) * {c}::UBIGINT) % {_M32}"


def _rotl(a: str, r: int) -> str:
    return f"(((({a}) << {r}) % {_M32}) | (({a}) >> {32 - r}))"


def _mix_k(k: str) -> str:
    return _mul(_rotl(_mul(k, 0xCC9E2D51), 15), 0x1B873593)


def _mix_h(h: str, k: str) -> str:
    return f"(({_rotl(f'xor({h}, {k})', 13)} * 5 + {0xE6546B64}) % {_M32})"


def _fmix(h: str) -> str:
    h1 = f"xor({h}, ({h}) >> 16)"
    h2 = _mul(h1, 0x85EBCA6B)
    h3 = f"xor({h2}, ({h2}) >> 13)"
    h4 = _mul(h3, 0xC2B2AE35)
    return f"xor({h4}, ({h4}) >> 16)"


def _bucket(b: str, n: str, buckets: int = 65536) -> str:
    """Bucket of a token given ``b``, its UTF-8 bytes as a list, and ``n``, their count."""
    blocks = (f"list_transform(range({n} // 4), lambda j: "
              f"{b}[4 * j + 1] | ({b}[4 * j + 2] << 8) | ({b}[4 * j + 3] << 16) | ({b}[4 * j + 4] << 24))")
    body = f"list_reduce({blocks}, lambda acc, k: {_mix_h('acc', _mix_k('k'))}, 42::UBIGINT)"
    tail = (f"list_reduce(list_transform(range({n} % 4), lambda q: {b}[({n} // 4) * 4 + q + 1] << (8 * q)), "
            f"lambda a, x: a | x, 0::UBIGINT)")
    h = f"xor(CASE WHEN {n} % 4 > 0 THEN xor({body}, {_mix_k(tail)}) ELSE {body} END, {n}::UBIGINT)"
    signed = f"(CAST({_fmix(h)} AS BIGINT) - CASE WHEN {_fmix(h)} >= 2147483648 THEN 4294967296 ELSE 0 END)"
    return f"CAST(((({signed}) % {buckets}) + {buckets}) % {buckets} AS INTEGER)"


def _token_bytes(t: str) -> str:
    return (f"list_transform(range(octet_length(encode({t}))), "
            f"lambda i: ('0x' || substr(hex(encode({t})), 2 * i + 1, 2))::UBIGINT)")


_FILTERED = "list_filter({toks}, lambda x: NOT list_contains(" + _SW + ", x))"

HASHING_TF = "WITH " + _PER_COLUMNID + f""",
toks AS (SELECT Columnid, unnest({_FILTERED.format(toks=_java_tokens('Tweet'))}) AS token FROM per_id),
coded AS (SELECT Columnid, {_token_bytes('token')} AS b, octet_length(encode(token)) AS n FROM toks),
hashed AS (SELECT Columnid, {_bucket('b', 'n')} AS bucket FROM coded)
SELECT Columnid, bucket, CAST(count(*) AS DOUBLE) AS tf FROM hashed GROUP BY Columnid, bucket"""

_IDF = f"""
usable AS (SELECT row_number() OVER () AS doc, Tweet FROM labelled_alerts
           WHERE Tweet IS NOT NULL AND sentiment BETWEEN 0 AND 3),
utoks AS (SELECT doc, unnest({_FILTERED.format(toks=_java_tokens('Tweet'))}) AS token FROM usable),
ucoded AS (SELECT doc, {_token_bytes('token')} AS b, octet_length(encode(token)) AS n FROM utoks),
uhashed AS (SELECT DISTINCT doc, {_bucket('b', 'n')} AS bucket FROM ucoded),
idf AS (SELECT bucket, count(*) AS df,
               ln(((SELECT count(*) FROM usable) + 1.0) / (count(*) + 1.0)) AS idf
        FROM uhashed GROUP BY bucket)"""

IDF_WEIGHTS = "WITH " + _IDF + """
SELECT bucket, df, idf FROM idf"""

TF_IDF = "WITH " + _ALERTS + "," + _IDF + f""",
bodies AS (SELECT id, {_body('text')} AS Tweet FROM alerts WHERE text IS NOT NULL),
atoks AS (SELECT id, unnest({_FILTERED.format(toks=_java_tokens('Tweet'))}) AS token FROM bodies),
acoded AS (SELECT id, {_token_bytes('token')} AS b, octet_length(encode(token)) AS n FROM atoks),
ahashed AS (SELECT id, {_bucket('b', 'n')} AS bucket FROM acoded),
tf AS (SELECT id, bucket, count(*) AS tf FROM ahashed GROUP BY id, bucket)
SELECT tf.id, tf.bucket, tf.tf * idf.idf AS weight FROM tf JOIN idf USING (bucket) WHERE tf.tf * idf.idf <> 0"""

# Query name -> SQL, for the jobs of the same names.
BY_QUERY = {
    "dedupe_alerts": DEDUPE_ALERTS,
    "alert_flatten": ALERT_FLATTEN,
    "json_decode": JSON_DECODE,
    "batch_row_count": BATCH_ROW_COUNT,
    "delivery_repeats": DELIVERY_REPEATS,
    "wire_offset_ranges": WIRE_OFFSET_RANGES,
    "line_count": LINE_COUNT,
    "split_place_body": SPLIT_PLACE_BODY,
    "parse_created_at": PARSE_CREATED_AT,
    "account_activity": ACCOUNT_ACTIVITY,
    "arrival_lag_stats": ARRIVAL_LAG_STATS,
    "preview_rows": PREVIEW_ROWS,
    "latest_alerts": LATEST_ALERTS,
    "latest_alerts_per_account": LATEST_ALERTS_PER_ACCOUNT,
    "drop_retweets": DROP_RETWEETS,
    "drop_mentions_hashtags": DROP_MENTIONS_HASHTAGS,
    "drop_handle_only": DROP_HANDLE_ONLY,
    "strip_links": STRIP_LINKS,
    "strip_emojis": STRIP_EMOJIS,
    "strip_tags": STRIP_TAGS,
    "clean_alert_text": CLEAN_ALERT_TEXT,
    "author_filter": AUTHOR_FILTER,
    "gazetteer_normalise": GAZETTEER_NORMALISE,
    "geocode_join": GEOCODE_JOIN,
    "coordinate_default": COORDINATE_DEFAULT,
    "geo_point": GEO_POINT,
    "attach_enrichment": ATTACH_ENRICHMENT,
    "top_places": TOP_PLACES,
    "geocode_match_rate": GEOCODE_MATCH_RATE,
    "unmatched_places": UNMATCHED_PLACES,
    "label_decode": LABEL_DECODE,
    "label_balance": LABEL_BALANCE,
    "clean_training_set": CLEAN_TRAINING_SET,
    "geo_heatmap": GEO_HEATMAP,
    "incident_counts": INCIDENT_COUNTS,
    "cell_class_share": CELL_CLASS_SHARE,
    "hourly_class_profile": HOURLY_CLASS_PROFILE,
    "search_page_scan": SEARCH_PAGE_SCAN,
    "page_overlap": PAGE_OVERLAP,
    "tokenize": TOKENIZE,
    "remove_stop_words": REMOVE_STOP_WORDS,
    "class_top_terms": CLASS_TOP_TERMS,
    "english_only": ENGLISH_ONLY,
    "hashing_tf": HASHING_TF,
    "idf_weights": IDF_WEIGHTS,
    "tf_idf": TF_IDF,
    "incident_bursts": INCIDENT_BURSTS,
}

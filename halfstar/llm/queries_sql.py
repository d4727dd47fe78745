"""DuckDB SQL for the corpus reports that SQL can state, over a view ``documents``. It shares no code with them."""

_TEXTS = "texts AS (SELECT doc_id, source, coalesce(text, '') AS text FROM documents)"

_LINES = """
lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM texts)
)"""

LINE_DEDUP_REPORT = rf"""
WITH {_TEXTS}, {_LINES},
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (coalesce(doc_id = keeper, true)), ''))
           AS kept_sha256
FROM keyed LEFT JOIN shared USING (key)
GROUP BY doc_id
"""

QUALITY_RULE_REPORT = rf"""
WITH {_TEXTS}, {_LINES},
words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM texts)
),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS three
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated) GROUP BY doc_id
),
sizes AS (SELECT doc_id, count(*) AS n_words, sum(length(word))::BIGINT AS word_chars FROM words GROUP BY doc_id),
keyed AS (
    SELECT lines.*, [source] AS host, digest, n_chars, lower(regexp_replace(line, '\PL', '', 'g')) AS key,
           regexp_full_match(replace(line, chr(11), ' '), '\s*(\S{{1,20}}\s+)?\S{{1,20}}[.!?]\s*') AS is_brief
    FROM lines JOIN (SELECT doc_id, source, md5(text) AS digest, length(text) AS n_chars FROM texts) USING (doc_id)
),
frequent AS (
    SELECT host, key, is_brief
    FROM keyed JOIN (SELECT host, count(DISTINCT digest) AS host_docs FROM keyed GROUP BY host) USING (host)
    WHERE key <> ''
    GROUP BY host, key, is_brief, host_docs
    HAVING count(DISTINCT digest) > greatest(5, is_brief::INT * 0.02 * host_docs)
),
held AS (
    SELECT *, sum(length(line) + 1) OVER text AS cover, sum(length(line) + 1) FILTER (copy = 1) OVER text AS content
    FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id, key, is_brief ORDER BY length(line) DESC) AS copy
        FROM keyed JOIN frequent USING (host, key, is_brief)
    )
    WINDOW text AS (PARTITION BY doc_id)
),
lost AS (
    SELECT doc_id, place, true AS is_lost FROM held
    WINDOW holders AS (PARTITION BY host, key, is_brief)
    QUALIFY 2 * count(DISTINCT digest) FILTER (2 * cover > n_chars) OVER holders <= count(DISTINCT digest) OVER holders
        OR digest <> arg_min(digest, (-content, cover, doc_id)) FILTER (2 * cover > n_chars) OVER holders
),
cleaned AS (
    SELECT doc_id, count(is_lost) AS n_frequent_lines,
           length(coalesce(string_agg(line, chr(10)) FILTER (is_lost IS NULL), '')) AS n_kept,
           count(*) FILTER (has_word) - count(DISTINCT line) FILTER (has_word) AS n_dup_lines
    FROM (SELECT *, regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word FROM keyed)
    LEFT JOIN lost USING (doc_id, place)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(word_chars, 0) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words, n_frequent_lines,
           if(text = '', 1, n_kept / length(text)) AS kept_share
    FROM texts JOIN cleaned USING (doc_id) LEFT JOIN sizes USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND kept_share >= 0.5 AS kept, n_frequent_lines, kept_share
FROM measured
"""

REPEATED_PASSAGE_REPORT = f"""
WITH {_TEXTS},
coded AS (SELECT doc_id, encode(text) AS data, strlen(text) AS n_bytes FROM texts),
windows AS (
    SELECT width, doc_id, unnest(starts) AS start,
           unnest([md5_number(data[first + 1 : first + width]) FOR first IN starts]) AS key
    FROM (SELECT *, range(n_bytes - width + 1) AS starts FROM (SELECT *, unnest([400, 200]) AS width FROM coded))
),
repeated AS (
    SELECT width, doc_id, start FROM windows
    QUALIFY 1 < if(
        width = 400, count(*) OVER (PARTITION BY key), row_number() OVER (PARTITION BY key ORDER BY doc_id, start)
    )
),
gaps AS (
    SELECT *, lag(start + width) OVER (PARTITION BY width, doc_id ORDER BY start) AS reach
    FROM (
        SELECT *, true AS is_window FROM repeated UNION ALL SELECT unnest([400, 200]), doc_id, n_bytes, false FROM coded
    )
    QUALIFY reach IS NULL OR reach < start
),
kept AS (
    SELECT width, doc_id, n_bytes, count(*) FILTER (is_window) AS n_spans,
           list(hex(data[coalesce(reach, 0) + 1 : start]) ORDER BY start) AS parts,
           unhex(array_to_string(parts, '')) AS rest, n_bytes - octet_length(rest) AS n_removed
    FROM gaps JOIN coded USING (doc_id)
    GROUP BY width, doc_id, n_bytes
),
deduped AS (
    SELECT doc_id, n_removed AS n_deduped, decode(unhex(array_to_string(
        [regexp_extract(part, '^(?:[89AB].)*((?:[0-7].|[CD].{{3}}|E.{{5}}|F.{{7}})*)', 1) FOR part IN parts], ''
    ))) AS deduped_text
    FROM kept WHERE width = 200
)
SELECT doc_id, n_bytes, n_removed, n_spans, sha256(rest) AS kept_sha256, n_deduped, deduped_text
FROM kept JOIN deduped USING (doc_id) WHERE width = 400
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
),
sizes AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS a
    FROM (
        SELECT lang, unnest(flatten([
            [words[first : first + more] FOR first IN generate_series(1, len(words) - more)] FOR more IN range(4)
        ])) AS words
        FROM pieces
    )
    GROUP BY ALL HAVING a >= 30
),
cuts AS (
    SELECT whole.*, head.a AS l, tail.a AS r, (2000000::HUGEINT * whole.a // (head.a + tail.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) AS whole
    JOIN counts AS head ON (head.lang, head.words) = (whole.lang, whole.words[:k])
    JOIN counts AS tail ON (tail.lang, tail.words) = (whole.lang, whole.words[k + 1:])
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
),
held AS (
    SELECT lang, part AS words, max(a) AS longer
    FROM (
        SELECT *, unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS part FROM counts
    )
    WHERE len(part) < len(words) GROUP BY lang, part
),
kept AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM cuts LEFT JOIN held USING (lang, words)
    WHERE 100 * coalesce(longer, 0) < 80 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM kept JOIN sizes USING (lang)
QUALIFY rank <= 2000
"""

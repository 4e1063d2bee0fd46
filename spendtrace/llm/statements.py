"""DuckDB SQL reference implementations of selected corpus jobs, over the `documents` and `benchmark` views."""

EXACT_DUPLICATES_SQL = r"""
WITH prints AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM prints
WINDOW copies AS (PARTITION BY text_sha256)
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS MATERIALIZED (
    SELECT item_id, width,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM (SELECT *, least(13, len(words)) AS width FROM texts WHERE doc_id IS NULL AND len(words) > 0)
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM passages JOIN windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""

UNIGRAM_SCORES_SQL = r"""
WITH tokens AS MATERIALIZED (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ), ' end')) AS token
    FROM documents JOIN folds USING (doc_id)  -- folds(doc_id, held_out) says which documents are not learned from
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known,
       (SELECT sum(uses)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(uses, 0) + 0.5) / (SELECT sum(uses) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
), counts AS MATERIALIZED (
    SELECT lang, phrase, width, count(*) AS uses
    FROM (
        SELECT lang, width, unnest(
            [array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
        ) AS phrase
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS width FROM pieces)
    )
    GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, width, uses AS a FROM counts WHERE width > 1 AND uses >= 30
), fragments AS (
    SELECT lang, array_to_string(words[first : last], ' ') AS phrase, max(a) AS longer
    FROM candidates, unnest(range(1, width)) AS firsts(first), unnest(range(first + 1, width + 1)) AS lasts(last)
    WHERE last - first + 1 < width
    GROUP BY ALL
), scored AS (
    SELECT whole.lang, whole.phrase, a, head.uses AS l, rest.uses AS r,
           (2000000 * a::HUGEINT // (head.uses::HUGEINT + rest.uses))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, width)) AS cut FROM candidates LEFT JOIN fragments USING (lang, phrase)) AS whole
    JOIN counts AS head ON head.lang = whole.lang AND head.phrase = array_to_string(words[: cut], ' ')
    JOIN counts AS rest ON rest.lang = whole.lang AND rest.phrase = array_to_string(words[cut + 1 :], ' ')
    WHERE 100 * coalesce(longer, 0)::HUGEINT < 80 * a::HUGEINT
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(uses)::BIGINT AS n FROM counts WHERE width = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""

"""DuckDB SQL fragments shared by the checking queries of the jobs.

The jobs' own checking SQL (used by the test-suite to check the Spark plans
on small tables) is built from these common table expressions over views
named like the stored tables.
"""

# Fragments of every non-null body (Java split semantics), sentences of every
# fragment, lexicon classes of every sentence, fragment means, comment means.
SCORING_CTES = r"""
c_src AS (SELECT * FROM comments WHERE body IS NOT NULL),
c_fl AS (
  SELECT comment_id,
         CASE WHEN body = '' THEN ['']
              WHEN rtrim(body, '.') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(body, '.'), '.') END AS frs
  FROM c_src),
c_fr AS (SELECT comment_id, generate_subscripts(frs, 1) - 1 AS fragment_pos, unnest(frs) AS fragment FROM c_fl),
c_sl AS (
  SELECT comment_id, fragment_pos,
         list_filter(regexp_extract_all(fragment, '[^!?]+[!?]*|[!?]+'),
                     lambda s: regexp_matches(s, '[^ \t\n\r\f]')) AS ss
  FROM c_fr),
c_se AS (SELECT comment_id, fragment_pos, generate_subscripts(ss, 1) - 1 AS sentence_pos, unnest(ss) AS sentence FROM c_sl),
c_tl AS (
  SELECT comment_id, fragment_pos, sentence_pos,
         regexp_extract_all(lower(sentence), '[\p{L}\p{N}]+(?:''\p{L}+)?|[^\p{L}\p{N} \t\n\r\f]') AS ts
  FROM c_se),
c_tk AS (SELECT comment_id, fragment_pos, sentence_pos, generate_subscripts(ts, 1) - 1 AS token_pos, unnest(ts) AS token FROM c_tl),
c_tn AS (SELECT *, (token IN ('no', 'not', 'never') OR (length(token) >= 4 AND suffix(token, 'n''t'))) AS neg FROM c_tk),
c_tsc AS (
  SELECT t.comment_id, t.fragment_pos, t.sentence_pos,
         CASE WHEN t.neg THEN 0
              ELSE coalesce(l.valence, 0) *
                   CASE WHEN coalesce(lag(t.neg) OVER (PARTITION BY t.comment_id, t.fragment_pos, t.sentence_pos
                                                      ORDER BY t.token_pos), false) THEN -1 ELSE 1 END
         END AS score
  FROM c_tn t LEFT JOIN lexicon l ON l.word = t.token),
c_cls AS (
  SELECT comment_id, fragment_pos, sentence_pos,
         CASE WHEN sum(score) <= -4 THEN 0 WHEN sum(score) <= -1 THEN 1 WHEN sum(score) = 0 THEN 2
              WHEN sum(score) <= 3 THEN 3 ELSE 4 END AS sentiment_class
  FROM c_tsc GROUP BY comment_id, fragment_pos, sentence_pos),
c_fs AS (
  SELECT f.comment_id, f.fragment_pos, coalesce(avg(k.sentiment_class), 'NaN'::DOUBLE) AS sentiment
  FROM c_fr f LEFT JOIN c_cls k ON k.comment_id = f.comment_id AND k.fragment_pos = f.fragment_pos
  GROUP BY f.comment_id, f.fragment_pos),
c_scores AS (
  SELECT c.comment_id, coalesce(avg(f.sentiment), 'NaN'::DOUBLE) AS sentiment
  FROM c_src c LEFT JOIN c_fs f ON f.comment_id = c.comment_id
  GROUP BY c.comment_id),
c_scored AS (
  SELECT c.*, s.sentiment, NOT isnan(s.sentiment) AS is_scored
  FROM c_src c JOIN c_scores s ON s.comment_id = c.comment_id)
"""

# Raw words of every non-null body: pieces between single spaces.
WORDS_CTES = r"""
w_src AS (SELECT * FROM comments WHERE body IS NOT NULL),
w_l AS (
  SELECT comment_id,
         CASE WHEN body = '' THEN ['']
              WHEN rtrim(body, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(body, ' '), ' ') END AS ws
  FROM w_src),
w_words AS (SELECT comment_id, generate_subscripts(ws, 1) - 1 AS word_pos, unnest(ws) AS word FROM w_l)
"""

# Search tokens of every non-null body.
SEARCH_CTES = r"""
s_src AS (SELECT * FROM comments WHERE body IS NOT NULL),
s_tok AS (SELECT comment_id, regexp_extract_all(lower(body), '[\p{L}\p{N}]+') AS toks FROM s_src)
"""


def with_ctes(*fragments: str) -> str:
    """Join CTE fragments into one WITH clause prefix."""
    return "WITH " + ",\n".join(f.strip() for f in fragments) + "\n"

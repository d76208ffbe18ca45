"""The sentiment rules written once more in SQL (DuckDB dialect), as tests.

``SENTIMENT_SQL_TEMPLATE`` scores the rows of ``{rows}`` by ``{id}`` and
``{text}`` with the tables sentiment_lexicon and sentiment_modifiers; it
returns id, compound_score, positive_score, negative_score, neutral_score
and sentiment_label.  Rounding goes through ``format``, which rounds the
double's exact binary value as Python does.
"""

_STEP = """
s{d} AS (SELECT *, CAST(CASE WHEN v{prev} IS NOT NULL AND p{d} IS NOT NULL AND NOT lex{d} AND inc{d} IS NOT NULL
                        THEN v{prev} + CASE WHEN v{prev} >= 0 THEN inc{d} * {scale} ELSE -(inc{d} * {scale}) END
                        ELSE v{prev} END AS DECIMAL(24,12)) AS b{d} FROM {src}),
n{d} AS (SELECT *, CAST(CASE WHEN b{d} IS NOT NULL AND p{d} IS NOT NULL AND NOT lex{d} AND neg{d}
                        THEN b{d} * -0.74 ELSE b{d} END AS DECIMAL(24,12)) AS v{d} FROM s{d}),"""

_ROLE = """
        EXISTS (SELECT 1 FROM sentiment_lexicon l WHERE l.token = nb.p{d}) AS lex{d},
        (SELECT CAST(m.increment AS DECIMAL(24,12)) FROM sentiment_modifiers m
         WHERE m.token = nb.p{d} AND m.kind = 'booster') AS inc{d},
        EXISTS (SELECT 1 FROM sentiment_modifiers m WHERE m.token = nb.p{d} AND m.kind = 'negator') AS neg{d}"""

SENTIMENT_SQL_TEMPLATE = ("""
WITH src AS ({rows}),
toks AS (SELECT {id} AS id, list_filter(string_split(coalesce({text}, ''), ' '), lambda t: length(t) > 1) AS toks
         FROM src),
tk AS (SELECT id, toks, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos,
              coalesce(list_position(toks, 'but'), 0) AS but FROM toks),
nb AS (SELECT id, pos, tok, but, CASE WHEN pos > 1 THEN toks[pos - 1] END AS p1,
              CASE WHEN pos > 2 THEN toks[pos - 2] END AS p2, CASE WHEN pos > 3 THEN toks[pos - 3] END AS p3
       FROM tk),
j AS (SELECT nb.*, (SELECT CAST(l.valence AS DECIMAL(24,12)) FROM sentiment_lexicon l WHERE l.token = nb.tok) AS v0,"""
    + ",".join(_ROLE.format(d=d) for d in (1, 2, 3)) + """
      FROM nb),"""
    + _STEP.format(d=1, prev=0, scale="1", src="j")
    + _STEP.format(d=2, prev=1, scale="0.95", src="n1")
    + _STEP.format(d=3, prev=2, scale="0.9", src="n2") + """
fin AS (SELECT id, coalesce(CAST(CASE WHEN but > 0 AND pos < but THEN v3 * 0.5
                                      WHEN but > 0 AND pos > but THEN v3 * 1.5 ELSE v3 END AS DECIMAL(24,12)),
                            0) AS v FROM n3),
agg AS (SELECT id, CAST(sum(v) AS DOUBLE) AS s, CAST(coalesce(sum(v + 1) FILTER (WHERE v > 0), 0) AS DOUBLE) AS p,
               CAST(coalesce(sum(1 - v) FILTER (WHERE v < 0), 0) AS DOUBLE) AS n,
               CAST(count(*) FILTER (WHERE v = 0) AS DOUBLE) AS z FROM fin GROUP BY id),
scores AS (
  SELECT t.id, CAST(format('{{:.4f}}', coalesce(a.s, 0) / sqrt(coalesce(a.s, 0) * coalesce(a.s, 0) + 15)) AS DOUBLE)
               AS compound_score,
         CASE WHEN a.p + a.n + a.z > 0 THEN CAST(format('{{:.3f}}', a.p / (a.p + a.n + a.z)) AS DOUBLE) ELSE 0.0 END
               AS positive_score,
         CASE WHEN a.p + a.n + a.z > 0 THEN CAST(format('{{:.3f}}', a.n / (a.p + a.n + a.z)) AS DOUBLE) ELSE 0.0 END
               AS negative_score,
         CASE WHEN a.p + a.n + a.z > 0 THEN CAST(format('{{:.3f}}', a.z / (a.p + a.n + a.z)) AS DOUBLE) ELSE 0.0 END
               AS neutral_score
  FROM toks t LEFT JOIN agg a ON t.id = a.id)
SELECT *, CASE WHEN compound_score >= 0.05 THEN 'POSITIVE' WHEN compound_score <= -0.05 THEN 'NEGATIVE'
               ELSE 'NEUTRAL' END AS sentiment_label
FROM scores
""")

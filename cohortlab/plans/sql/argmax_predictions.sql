-- Most probable class under the saved softmax model.
WITH sw AS (SELECT i, j, value FROM saved_weights WHERE model_name = 'embedding_softmax' AND kind = 'weight'),
sb AS (SELECT j, value FROM saved_weights WHERE model_name = 'embedding_softmax' AND kind = 'bias'),
valid AS (
  SELECT vec_id, embedding FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64 AND len(list_filter(embedding, lambda x: x IS NULL)) = 0),
x AS (SELECT vec_id, unnest(range(0, 64)) AS i, unnest(embedding) AS v FROM valid),
s AS (
  SELECT x.vec_id, sw.j, sum(CAST(x.v AS DOUBLE) * sw.value) + sb.value AS s
  FROM x JOIN sw ON sw.i = x.i JOIN sb ON sb.j = sw.j GROUP BY x.vec_id, sw.j, sb.value),
sl AS (SELECT vec_id, list(s ORDER BY j) AS scores FROM s GROUP BY vec_id),
lin AS (SELECT e.vec_id, e.label, sl.scores FROM embeddings e LEFT JOIN sl USING (vec_id)),
prob AS (
  SELECT vec_id, label,
         list_transform(scores, lambda v: exp(v - list_max(scores)) / list_sum(list_transform(scores, lambda u: exp(u - list_max(scores))))) AS probabilities
  FROM lin),
arg AS (SELECT vec_id, CAST(list_position(probabilities, list_max(probabilities)) - 1 AS INTEGER) AS prediction, label FROM prob)
SELECT vec_id, prediction, label FROM arg

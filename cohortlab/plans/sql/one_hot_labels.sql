-- Ten-way indicators of the class labels.
SELECT vec_id, CASE WHEN label BETWEEN 0 AND 9 THEN list_transform(range(0, 10), lambda k: CASE WHEN k = label THEN 1 ELSE 0 END)::INTEGER[] END AS one_hot FROM embeddings

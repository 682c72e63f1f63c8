-- First ten scores as probabilities, top class, confidence and one-hot label.
WITH s AS (SELECT vec_id, label, list_transform(embedding[1:10], lambda x: CAST(x AS DOUBLE)) AS s FROM embeddings WHERE len(embedding) >= 10),
p AS (SELECT vec_id, label,
        CASE WHEN list_bool_and(list_transform(s, lambda x: x BETWEEN 0 AND 1)) AND abs(list_sum(s) - 1) <= 1e-3 THEN s
             ELSE list_transform(s, lambda x: exp(x - list_max(s)) / list_sum(list_transform(s, lambda y: exp(y - list_max(s))))) END AS probs
      FROM s)
SELECT vec_id, probs, CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS top_class, list_max(probs) AS confidence,
       list_transform(range(10), lambda i: CASE WHEN i = label THEN 1 ELSE 0 END) AS one_hot
FROM p

-- Every 50th embedding's five best neighbours, by scoring all pairs.
WITH usable AS (
    SELECT DISTINCT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, held.vec_id,
           list_dot_product(asked.vector, held.vector)::BIGINT AS score
    FROM usable AS asked JOIN usable AS held ON asked.vec_id <> held.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5

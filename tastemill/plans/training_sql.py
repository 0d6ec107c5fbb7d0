"""DuckDB reference SQL for the queries in ``training`` that do not fit a model."""

MODEL_ENTRIES = """
SELECT 'user' AS side, user_index AS entity_index, user_id AS entity_id, features
FROM user_vocab LEFT JOIN user_factors USING (user_index)
UNION ALL
SELECT 'item', item_index, product_id, features FROM item_vocab LEFT JOIN item_factors USING (item_index)
"""

_SIDE_CHECK = """count(label) AS n_labels, count(features) AS n_vectors,
    count(*) - count(features) AS n_labels_without_vector, count(*) - count(label) AS n_vectors_without_label,
    count(*) FILTER (list_bool_and(list_transform(features, lambda x: x = 0))) AS n_zero_vectors,
    max(len(features))::INT AS vector_size,
    max(sqrt(list_dot_product(features::DOUBLE[], features::DOUBLE[]))) AS max_norm"""

MODEL_CHECK = f"""
SELECT 'user' AS side, {_SIDE_CHECK}
FROM (SELECT user_id AS label, features FROM user_vocab FULL JOIN user_factors USING (user_index))
UNION ALL
SELECT 'item', {_SIDE_CHECK}
FROM (SELECT product_id AS label, features FROM item_vocab FULL JOIN item_factors USING (item_index))
"""

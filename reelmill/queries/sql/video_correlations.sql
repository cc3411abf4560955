SELECT x_column, y_column, pair_count, pearson_r
FROM {{correlation_matrix}}
WHERE (x_column, y_column) IN (('view_count', 'like_count'), ('subscriber_count', 'view_count'))

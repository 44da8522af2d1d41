SELECT *
FROM (VALUES ('view', 1, NULL), ('search', 2, 'view'), ('add_to_cart', 3, 'search'), ('purchase', 4, 'add_to_cart'))
    AS steps(step_name, step_order, prev_step)

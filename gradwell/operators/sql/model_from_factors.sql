-- Valid factor rows of both sides widened to double.
WITH x AS (SELECT 'user' AS side, id, features FROM user_factors UNION ALL SELECT 'item', id, features FROM item_factors)
SELECT side, id, CAST(features AS DOUBLE[]) AS features FROM x
WHERE features IS NOT NULL AND len(features) = 8 AND list_count(features) = 8

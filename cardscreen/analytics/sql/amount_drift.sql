-- Each day's population stability index against the history's deciles.
-- uses: clean_history, typed_messages
WITH edges AS (
    SELECT list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS edges
    FROM (SELECT list(amount ORDER BY amount) AS sorted FROM clean_history HAVING count(*) > 0)
), binned AS (
    SELECT arrival_date, len(list_filter(edges, lambda e: e < amount)) AS bin
    FROM edges, (SELECT NULL::DATE AS arrival_date, amount FROM clean_history
                 UNION ALL
                 SELECT arrived_at::DATE, amount FROM typed_messages WHERE card_id IS NOT NULL AND isfinite(amount))
), shares AS (
    SELECT arrival_date, k, count(*) AS total, (count(*) FILTER (bin = k) + 0.5)::DOUBLE / (count(*) + 5) AS part
    FROM binned, range(10) t(k) GROUP BY ALL
)
SELECT d.arrival_date, d.total AS messages, sum((d.part - h.part) * ln(d.part / h.part)) AS psi
FROM shares d JOIN shares h USING (k)
WHERE d.arrival_date IS NOT NULL AND h.arrival_date IS NULL
GROUP BY ALL

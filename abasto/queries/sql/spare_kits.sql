-- Lists every frequent set, which only small samples allow, and keeps those that cannot grow.
-- uses: clean_postings
WITH RECURSIVE contents AS (
    SELECT DISTINCT work_order, material FROM clean_postings
    WHERE work_order IS NOT NULL AND material IS NOT NULL
), held AS (
    SELECT [material] AS kit, work_order FROM contents
    UNION ALL
    SELECT list_append(kit, material) AS larger, work_order
    FROM held JOIN contents USING (work_order)
    WHERE material > kit[-1]
    QUALIFY count(*) OVER (PARTITION BY larger) >= 3
), counted AS (
    SELECT kit, count(*) AS n FROM held GROUP BY kit
), members AS (
    SELECT *, [other FOR other IN kit IF other <> material] AS rest
    FROM (SELECT kit, n, unnest(kit) AS material FROM counted WHERE len(kit) > 1)
)
SELECT m.kit, material, m.n AS n_work_orders, m.n / others.n AS confidence,
    confidence / (alone.n / (SELECT count(DISTINCT work_order) FROM contents)) AS lift
FROM members m
JOIN counted others ON others.kit = rest
JOIN counted alone ON alone.kit = [material]
WHERE NOT EXISTS (FROM members larger WHERE larger.rest = m.kit AND larger.n = m.n)

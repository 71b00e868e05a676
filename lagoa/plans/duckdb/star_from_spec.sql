SELECT
    CAST(year(o_orderdate) * 100 + month(o_orderdate) AS INT) AS sk_tempo,
    l_suppkey,
    p_type,
    p_brand,
    l_returnflag,
    sum(l_quantity) FILTER (isfinite(l_quantity)) AS total_quantity,
    avg(l_extendedprice) FILTER (isfinite(l_extendedprice)) AS price_mean,
    min(l_extendedprice) FILTER (isfinite(l_extendedprice)) AS price_min,
    max(l_extendedprice) FILTER (isfinite(l_extendedprice)) AS price_max
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN part ON l_partkey = p_partkey
WHERE o_orderdate IS NOT NULL AND l_suppkey IS NOT NULL AND p_type IS NOT NULL
GROUP BY ALL

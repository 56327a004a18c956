-- The extremes and the sample standard deviation of each vector position.
-- uses: vector_elements
SELECT position, min(x) AS low, max(x) AS high, stddev_samp(x) AS deviation FROM vector_elements GROUP BY ALL

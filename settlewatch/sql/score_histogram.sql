SELECT b.bin::INT AS bin, (b.bin * 0.05)::DOUBLE AS bin_start, coalesce(c.trades, 0) AS trades
FROM range(20) AS b(bin)
LEFT JOIN (SELECT least(floor(suspension_probability * 20), 19)::INT AS bin, count(*) AS trades
           FROM score_view WHERE suspension_probability IS NOT NULL GROUP BY 1) c ON c.bin = b.bin

WITH shares AS (
    SELECT segment_type, segment, 100 * count(*) / (SELECT count(*) FROM loans_master) AS pct
    FROM loans_master UNPIVOT INCLUDE NULLS (segment FOR segment_type IN (grade, purpose))
    GROUP BY segment_type, segment
)
SELECT *, pct * pct AS hhi_contrib FROM shares

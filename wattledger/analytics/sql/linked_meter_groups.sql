WITH RECURSIVE identities AS (
    SELECT meter_id, kind,
           translate(regexp_replace(value, '^ +| +$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS value
    FROM (
        SELECT meter_id, 'point' AS kind, meter_point AS value FROM meters
        UNION ALL SELECT meter_id, 'serial', meter_serial FROM meters
    )
),
links AS (
    SELECT a.meter_id AS one, b.meter_id AS other
    FROM identities a JOIN identities b USING (kind, value)
    WHERE value <> ''
),
reached AS (
    SELECT meter_id, meter_id AS member FROM meters
    UNION
    SELECT meter_id, other FROM reached JOIN links ON one = member
)
SELECT meter_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL

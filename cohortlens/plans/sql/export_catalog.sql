-- Centre, export date and last delivery of every export name.
SELECT n.export,
       CASE WHEN contains(n.export, 'HD') THEN 'HD'
            WHEN contains(n.export, 'KUM') THEN 'KUM'
            WHEN contains(n.export, 'MRI') THEN 'MRI'
            WHEN contains(n.export, 'TUE') THEN 'TUE'
            WHEN contains(n.export, 'MHH') THEN 'MHH'
            WHEN contains(n.export, 'HDP') THEN 'HDP'
            WHEN contains(n.export, 'MHHP') THEN 'MHH' END AS center,
       CASE WHEN length(regexp_extract(n.export, '[0-9]+')) = 8
            THEN CAST(try_strptime(regexp_extract(n.export, '[0-9]+'), '%Y%m%d') AS DATE) END AS export_date,
       d.delivered_at
FROM (SELECT export FROM export_files UNION SELECT export FROM exports) n
LEFT JOIN (SELECT export, max(delivered_at) AS delivered_at FROM exports GROUP BY export) d USING (export)

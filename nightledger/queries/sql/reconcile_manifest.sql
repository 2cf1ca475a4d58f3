-- uses: manifest_destination
SELECT line_id, link, region, data, note, destination,
       CASE WHEN landed_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN 'exists'
            WHEN landed_at IS NOT NULL THEN 'downloaded'
            ELSE 'error' END AS result
FROM link_manifest
JOIN manifest_destination USING (line_id)
LEFT JOIN landed_files ON path = destination

-- uses: link_month
SELECT line_id, region || '/' || month || '-' || data || '.csv.gz' AS destination
FROM link_manifest JOIN link_month USING (line_id)

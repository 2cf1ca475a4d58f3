SELECT * FROM link_manifest

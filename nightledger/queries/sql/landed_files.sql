SELECT path FROM snapshot_files

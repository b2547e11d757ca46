-- Files under each dataset folder, less metadata.json and housekeeping files.
-- Views: manifest_docs, lake_files.
WITH d AS (SELECT DISTINCT regexp_replace(path, '/metadata\.json$', '') AS folder FROM manifest_docs)
SELECT d.folder AS dataset_path, substr(l.path, length(d.folder) + 2) AS rel_path, l.bytes AS bytes
FROM d JOIN lake_files l ON starts_with(l.path, d.folder || '/')
WHERE l.path <> d.folder || '/metadata.json'
  AND regexp_extract(l.path, '[^/]*$') NOT IN ('.DS_Store', 'Thumbs.db', '.gitkeep', 'desktop.ini', '__init__.py')

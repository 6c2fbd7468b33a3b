SELECT * FROM registry_assets WHERE snapshot_id = 'current'

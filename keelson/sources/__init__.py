"""Reading tables and feeds, the versioned store for production and data
branches (with month manifests for the fact), and catalog names, snapshots
and publishing."""

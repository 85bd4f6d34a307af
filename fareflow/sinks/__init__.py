"""Writers: the partitioned offer store, the per-search CSV tree, the manifest and reports."""

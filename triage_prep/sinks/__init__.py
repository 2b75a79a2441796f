"""Writers for dataset files, reports and tables that support upserts."""

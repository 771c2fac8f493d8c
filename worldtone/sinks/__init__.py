"""Writers for the job's outputs: text, gzip TSV, CSV and GeoJSON."""

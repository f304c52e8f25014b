"""Read and write WACZ web archives: ZIP packages of WARC files and their indexes."""

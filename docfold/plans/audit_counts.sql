{release_file_counts}

SELECT max(release_version) AS latest_release FROM ar_file_info

{sunset_deletes}

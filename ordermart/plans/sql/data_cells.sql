COLUMNS(* EXCLUDE (source_dir, source_file, source_seq))

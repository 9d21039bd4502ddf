SELECT file_path,
    first_value(file_path) OVER (PARTITION BY file_bytes ORDER BY landed_at, file_path) AS original_path,
    octet_length(file_bytes) AS size_bytes,
    count(*) OVER (PARTITION BY file_bytes) AS copy_count
FROM extracted_files
WHERE ends_with(file_path, '.csv') AND NOT contains(regexp_replace(file_path, '[^/]*$', ''), '__MACOSX')
    -- Cast to text, a blob shows its line ends as escapes.
    AND len(list_filter(regexp_split_to_array(file_bytes::VARCHAR, '(\\x0D)?\\x0A'), lambda line: line <> '')) >= 2
QUALIFY file_path <> original_path

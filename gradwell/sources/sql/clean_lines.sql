-- Trimmed coordinate-file lines without blank and % comment lines.
SELECT path, pos, s AS line
FROM (
  SELECT path, pos, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
  FROM entry_lines WHERE starts_with(path, 'entry/')
)
WHERE s <> '' AND NOT starts_with(s, '%')

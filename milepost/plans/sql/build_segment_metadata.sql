-- The latest segments with their geography codes, mean speeds and bounding boxes.
SELECT * FROM built_segments

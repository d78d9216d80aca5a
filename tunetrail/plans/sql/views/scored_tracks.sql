-- The tracks with complete features and their scores.
SELECT track_id, artist_id, isrc,
    CASE danceability WHEN 'danceable' THEN 1 WHEN 'not_danceable' THEN 0 ELSE 0.5 END::DOUBLE AS danceable,
    CASE timbre WHEN 'bright' THEN 1 WHEN 'dark' THEN 0 ELSE 0.5 END::DOUBLE AS bright,
    CASE instrumentality WHEN 'instrumental' THEN 1 WHEN 'voice' THEN 0 ELSE 0.5 END::DOUBLE AS instrumental,
    CASE tonality WHEN 'tonal' THEN 1 WHEN 'atonal' THEN 0 ELSE 0.5 END::DOUBLE AS tonal,
    CASE gender WHEN 'male' THEN gender_prob WHEN 'female' THEN -gender_prob ELSE 0 END::DOUBLE AS male
FROM song_data JOIN audio_features USING (isrc)
WHERE danceability IS NOT NULL AND timbre IS NOT NULL

SELECT isrc FROM song_data WHERE isrc IS NOT NULL
EXCEPT SELECT isrc FROM audio_features
EXCEPT SELECT isrc FROM failed_isrcs
EXCEPT SELECT isrc FROM invalid_mbids

SELECT DISTINCT scene_id, tile FROM band_chunks

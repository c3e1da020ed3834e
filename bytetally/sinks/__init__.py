"""Writers: metric tables, replay-safe appends, hour upserts, the historical copy
and dimension provisioning."""

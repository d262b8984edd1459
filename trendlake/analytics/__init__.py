"""Chart, video, region, channel, category and tag analytics not covered by the marts.

Windows that partition the fact table by video and region hold at most one row per calendar day, regardless of
the video's popularity.
"""

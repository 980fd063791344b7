"""Streaming jobs that incrementally update stored tables as new files arrive.

Records reach the city's systems days to months late and must still be counted, so no job sets a
watermark. Each converges to the same result as its batch counterpart, regardless of arrival order.

Stored data does not depend on the run date, which is applied at read time. A job can therefore be
resumed on any later day. All other rules must stay the same for a given output directory.
"""

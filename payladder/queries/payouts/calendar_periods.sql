SELECT DISTINCT year, quarter FROM time_master WHERE year IS NOT NULL AND quarter IS NOT NULL

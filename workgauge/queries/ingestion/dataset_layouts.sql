-- Each dataset's table id, frequency code, first year, codes of the total, and raw fields of its measures.
SELECT * FROM (VALUES
    ('unemployment', '80590ENG', 'MM', 2015, ['Sex', 'Age'], ['T001038', '52052   '],
     'SeasonallyAdjusted_6', 'SeasonallyAdjusted_8'),
    ('vacancies', '84545ENG', 'KW', 2015, [], [], 'VacanciesSeasonallyAdjustedUnfilled_1', NULL),
    ('wages', '85663ENG', 'MM', 2020, ['CaoSector', 'SectorBranchesSIC2008', 'Version'],
     ['T001020', 'T001081', 'A045600   '],
     'HourlyCaoWagesInclSpecialPayments_4', 'HourlyCaoWagesInclSpecialPayments_11'),
    ('cpi', '86141ENG', 'MM', 2020, ['ExpenditureCategories'], ['T001112  '], 'CPI_1', 'AnnualRateOfChangeCPI_5')
) layouts(dataset, source_id, frequency, first_year, dimensions, codes, first_field, second_field)

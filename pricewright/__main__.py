from pricewright.cli import main

main()
